"""sentinela: Spark jobs for public environmental infraction notices.

The package turns landed CSV archives of enforcement notices into a typed,
deduplicated table and answers the questions a monitoring dashboard asks of it:
period and state filters, fine totals and distributions, offender rankings with
personal tax ids masked, fuzzy name search, data-quality audits, change-feed
upserts, ad hoc SQL and localised report text.

Layout:

* ``functions``  -- column expressions (parsing, text, documents, localisation).
* ``sources``    -- table readers, archive member parsing, snapshot writes, SQL.
* ``operators``  -- DataFrame-to-DataFrame steps (curation, filters, reports...).
* ``plans``      -- named jobs that read the tables under a folder and run the
                    operators with their standard parameters.
* ``streaming``  -- Structured Streaming versions of ingest and upsert.
"""

__version__ = "0.1.0"
