"""Finding licences and rights notices in documents by ordered signatures.

A document is looked at closely only if it holds one of the rules' keywords,
and a rule is tried only where its own keyword stands. Where matches overlap,
one that lies within a match of the same or a higher level says nothing new
and is left out: "general public license" within "licensed under the GNU
General Public License, version 3".
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.licence_rules import Rule, signature_rules

# Words are runs of digits, letters and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = BETWEEN.replace("[", "[^", 1)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARK = "\x01"  # can't be part of a word

# Phrases that always count, with their labels and keywords.
PHRASES = [
    Rule("cc-by", "cc", "cc by", 0, 0.8),
    Rule("gpl", "license", "general public license", 0, 0.8),
    Rule("reserved", "reserved", "all rights reserved", 0, 0.6),
]


def _any_keyword(rules: list[Rule]) -> str:
    """One pattern for texts that may hold a keyword, in any case."""
    words = sorted({rule.keyword for rule in rules})
    starts = [f"{first}(?:{'|'.join(w[1:] for w in group)})" for first, group in groupby(words, key=lambda w: w[0])]
    return f"(?i)(?<![a-z])(?:{'|'.join(starts)})"


def _table(rules: list[Rule]) -> Column:
    """The rules as an array that expressions can go through."""
    rows = [{"rule": i, "pattern": f"(?<= )(?:{r.pattern})(?= )"} | {k: getattr(r, k) for k in ("level", "keyword", "label", "certainty")} for i, r in enumerate(rules)]
    kind = "array<struct<rule:int,level:int,keyword:string,pattern:string,label:string,certainty:double>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def _places(plain: Column, rule: Column) -> Column:
    """Where a rule matches, in words from 0: (start, back, level, rule, label,
    certainty), with ``back`` the negative end, so that of two matches with one
    start the longer sorts first."""
    found = F.regexp_extract_all(plain, rule["pattern"], F.lit(0))
    words = F.split(F.regexp_replace(plain, rule["pattern"], F.lit(f"{MARK}$0")), " ")
    # The text begins with a space, so word 0 is the second piece.
    starts = F.filter(F.transform(words, lambda w, i: F.when(F.startswith(w, F.lit(MARK)), i - 1)), lambda i: i.isNotNull())
    length = lambda text: F.size(F.split(text, " "))
    told = [rule[c].alias(c) for c in ("level", "rule", "label", "certainty")]
    match = lambda start, text: F.struct(start.alias("start"), (-start - length(text)).alias("back"), *told)
    return F.when(F.size(found) > 0, F.zip_with(starts, found, match))


def find_licences(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """What each document (doc_id, text) says about its licence.

    ``n_words`` counts its words; ``phrases`` are all places of the base
    phrases ("cc by", "general public license", "all rights reserved") as
    (start, label), with ``start`` in words from 0; ``labels`` are the sorted
    labels of those and of all signatures found; ``certainty``, from 0 to 1, is
    that of the surest one, 0 where there is none.

    A null text counts as empty; repeated rows each give a row. Extra columns
    play no part.
    """
    rules = PHRASES + (signature_rules() if rules is None else rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), BETWEEN, " ")
    rows = documents.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(text.rlike(_any_keyword(rules)), plain).alias("plain"))

    held = F.array_intersect(F.split("plain", " "), F.split(F.lit(" ".join(sorted({r.keyword for r in rules}))), " "))
    rows = rows.withColumn("held", F.when(F.col("plain").isNotNull(), held))
    tried = F.filter(_table(rules), lambda r: F.array_contains("held", r["keyword"]))
    matches = F.flatten(F.filter(F.transform(tried, lambda r: _places(F.col("plain"), r)), lambda m: m.isNotNull()))
    rows = rows.withColumn("matches", F.when(F.size("held") > 0, F.sort_array(matches)))

    # Going through the matches by their start, ends[n] is the farthest end of
    # those of level 1 to n + 1: one that ends no farther lies within another.
    start = F.struct(F.expr("array(0, 0, 0)").alias("ends"), F.expr("cast(array() as array<string>)").alias("labels"), F.lit(0.0).alias("certainty"))

    def take(so_far: Column, match: Column) -> Column:
        end, level = -match["back"], match["level"]
        inside = (level > 0) & (F.get(so_far["ends"], level - 1) >= end)
        ends = F.transform(so_far["ends"], lambda e, i: F.when((level > 0) & (i >= level - 1), F.greatest(e, end)).otherwise(e))
        labels = F.when(F.array_contains(so_far["labels"], match["label"]), so_far["labels"]).otherwise(F.array_append(so_far["labels"], match["label"]))
        kept = F.struct(ends.alias("ends"), labels.alias("labels"), F.greatest(so_far["certainty"], match["certainty"]).alias("certainty"))
        return F.when(inside, so_far).otherwise(kept)

    rows = rows.withColumn("found", F.when(F.size("matches") > 0, F.aggregate("matches", start, take)))
    phrases = F.transform(F.filter("matches", lambda m: m["level"] == 0), lambda m: F.struct(m["start"].cast("long").alias("start"), m["label"].alias("label")))
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(phrases, F.expr("cast(array() as array<struct<start:bigint,label:string>>)")).alias("phrases"),
        F.coalesce(F.array_sort("found.labels"), F.expr("cast(array() as array<string>)")).alias("labels"),
        F.coalesce("found.certainty", F.lit(0.0)).alias("certainty"),
    )
