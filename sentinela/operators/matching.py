"""Offender name search: fuzzy scores, substring matches and profiles.

Scoring every search term against every distinct offender name grows with
the product of the two. Instead, candidates come from an equi-join on
character 3-grams, chosen so that no pair that can reach the cut-off is
missed:

* containment (score 90) needs the name to hold every gram of the term, so
  the term's rarest gram suffices;
* 100 x edit similarity >= 90 allows at most d = len(term) // 9 edits, and
  each edit destroys at most 3 grams, so a name within reach shares at least
  one of any ``3d + 1`` distinct grams of the term: the rarest ones are used;
* 95 x similarity of the sorted words >= 90 allows len // 18 edits of the
  sorted form, handled the same way on sorted-form grams;
* a term with too few distinct grams for that bound falls back to the names
  whose length is within 10% of its own (a length equi-join).

Scores are then computed exactly with Spark's ``levenshtein`` on the
candidates only, and the best five per term kept with a per-term group
limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.text import fold_for_search
from sentinela.operators.ranking import top_k
from sentinela.sources.tables import reliable_checkpoint

Q = 3
MIN_SCORE = 90.0


def grams(c: Column, q: int) -> Column:
    """Distinct substrings of length ``q`` (empty when the text is shorter)."""
    n = F.length(c)
    subs = F.transform(F.sequence(F.lit(1), n - q + 1), lambda i: F.substring(c, i, q))
    return F.when(n >= q, F.array_distinct(subs)).otherwise(F.array().cast("array<string>"))


def sorted_words(c: Column) -> Column:
    return F.array_join(F.array_sort(F.split(c, " ")), " ")


def similarity(a: Column, b: Column) -> Column:
    longer = F.greatest(F.length(a), F.length(b))
    return F.lit(1.0) - F.levenshtein(a, b) / longer


def gram_rows(df: DataFrame, key: str, texts: dict[str, tuple[str, tuple[int, ...]]]) -> DataFrame:
    """(key, form, gram) rows: for each form, the substrings of the given
    sizes of its text column.

    Built by exploding character positions and cutting substrings, which
    stay in generated code (array lambdas would be interpreted per element).
    A gram repeated inside one text gives repeated rows; callers only count
    or join them.
    """
    kinds = F.array(*[
        F.struct(F.lit(form).alias("form"), F.lit(col).alias("col"), F.lit(q).alias("q"))
        for form, (col, sizes) in texts.items()
        for q in sizes
    ])
    cols = sorted({col for col, _ in texts.values()})
    longest = F.greatest(*[F.length(c) for c in cols]) if len(cols) > 1 else F.length(cols[0])
    spots = df.select(key, *cols, F.explode(F.sequence(F.lit(1), F.greatest(longest, F.lit(1)))).alias("pos"))
    per_kind = spots.select(key, *cols, "pos", F.explode(kinds).alias("k"))
    text = F.lit(None).cast("string")
    for c in cols:
        text = F.when(F.col("k.col") == c, F.col(c)).otherwise(text)
    fits = (F.col("pos") + F.col("k.q") - 1) <= F.length("_text")
    return (
        per_kind.withColumn("_text", text)
        .where(fits)
        .select(key, F.col("k.form").alias("form"), F.expr("substring(_text, pos, k.q)").alias("gram"))
    )


def _name_keys(names: DataFrame, text: str, with_sorted: bool) -> DataFrame:
    """(name_key, form, gram) rows: 1- to 3-grams of the text ('n'),
    3-grams of its sorted words ('s') and its length ('len')."""
    texts = {"n": (text, (1, 2, Q))}
    if with_sorted:
        texts["s"] = ("_sorted", (Q,))
    grams_ = gram_rows(names, "name_key", texts)
    lengths = names.select("name_key", F.lit("len").alias("form"), F.length(text).cast("string").alias("gram"))
    return grams_.unionByName(lengths)


def _rarest(term_grams: DataFrame, gram_freq: DataFrame, how_many: str) -> DataFrame:
    """Per (term, purpose) the ``how_many`` rarest grams, rarity being the
    number of names holding the gram."""
    rated = term_grams.join(gram_freq, ["form", "gram"], "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    w = Window.partitionBy("term_id", "purpose").orderBy("freq", "gram")
    return rated.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col(how_many)).select("term_id", "form", "gram")


def term_keys(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a name within reach of a term must share with it: one of any
    ``need`` of the term's grams a purpose, (term_id, purpose, form, gram,
    need), or for terms with too few grams its length, (term_id, form, gram)."""
    t = F.col("t")
    st = sorted_words(t)
    length = F.length(t)
    edits = F.floor(length / 9).cast("int")
    sorted_edits = F.floor(length / 18).cast("int")
    term_rows = terms.select("term_id", "t", st.alias("st"), length.alias("len"), edits.alias("k"), sorted_edits.alias("ks"))

    contain = term_rows.select(
        "term_id", F.lit("contain").alias("purpose"), F.lit("n").alias("form"),
        F.explode(F.when(F.col("len") >= Q, grams(t, Q)).otherwise(F.array(t))).alias("gram"),
    ).withColumn("need", F.lit(1))
    edit = term_rows.where(F.col("len") >= Q).select(
        "term_id", F.lit("edit").alias("purpose"), F.lit("n").alias("form"), F.explode(grams(t, Q)).alias("gram"),
        (F.col("k") * Q + 1).alias("need"), F.size(grams(t, Q)).alias("have"),
    )
    sort_edit = term_rows.where(F.length("st") >= Q).select(
        "term_id", F.lit("sorted").alias("purpose"), F.lit("s").alias("form"), F.explode(grams(F.col("st"), Q)).alias("gram"),
        (F.col("ks") * Q + 1).alias("need"), F.size(grams(F.col("st"), Q)).alias("have"),
    )
    enough = (F.col("have") >= F.col("need"))
    term_grams = contain.unionByName(edit.where(enough).drop("have")).unionByName(sort_edit.where(enough).drop("have"))
    short_of_grams = edit.where(~enough).select("term_id").unionByName(sort_edit.where(~enough).select("term_id")).distinct()
    # Names whose length allows 10 x edits <= longer length, in integers.
    lo = F.floor((F.col("len") * 9 + 9) / 10).cast("int")
    hi = F.floor((F.col("len") * 10) / 9).cast("int")
    band = term_rows.join(short_of_grams, "term_id", "left_semi").select(
        "term_id",
        F.lit("len").alias("form"),
        F.explode(F.transform(F.sequence(lo, hi), lambda x: x.cast("string"))).alias("gram"),
    )
    return term_grams, band


def fuzzy_candidates(terms: DataFrame, names: DataFrame) -> DataFrame:
    """(term_id, name_key) pairs that may score at least 90.

    ``terms`` has term_id and folded ``t``; ``names`` has name_key and
    folded ``n`` (both non-empty).
    """
    names = names.withColumn("_sorted", sorted_words(F.col("n")))
    term_grams, band = term_keys(terms)
    # Grams that no term has are dropped before anything is counted or shuffled.
    used = term_grams.select("form", "gram").unionByName(band.select("form", "gram")).distinct()
    keys = _name_keys(names, "n", with_sorted=True).join(used, ["form", "gram"], "left_semi")
    freq = keys.groupBy("form", "gram").agg(F.count(F.lit(1)).alias("freq"))
    wanted = _rarest(term_grams, freq, "need").unionByName(band)
    return wanted.join(keys, ["form", "gram"]).select("term_id", "name_key").distinct()


def watch_list(terms: DataFrame) -> DataFrame:
    """(term_id, t, form, gram): a name that scores at least 90 for a term has
    one of its keys. Made from the terms alone, so it fits names that are yet to
    come; grams within a word are taken before those across two."""
    folded = terms.select("term_id", fold_for_search("term").alias("t")).where(F.col("t") != "")
    term_grams, band = term_keys(folded)
    blanks = F.length("gram") - F.length(F.translate("gram", " ", ""))
    first = Window.partitionBy("term_id", "purpose").orderBy(blanks, "gram")
    chosen = term_grams.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= F.col("need")).select("term_id", "form", "gram")
    return chosen.unionByName(band).distinct().join(folded, "term_id")


def watched_names(rows: DataFrame, watched: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows whose ``offender_name`` scores at least ``min_score`` for a
    watched term, with ``term_id`` and ``score``, at times repeated. Needs
    neither sorting nor grouping, so ``rows`` may be a stream."""
    n = F.col("n")
    texts = rows.withColumn("n", fold_for_search("offender_name")).where(n != "")
    parts = lambda text, q, form: F.transform(grams(text, q), lambda g: F.struct(F.lit(form).alias("form"), g.alias("gram")))
    size = F.array(F.struct(F.lit("len").alias("form"), F.length(n).cast("string").alias("gram")))
    keyed = texts.select("*", F.inline(F.array_union(F.concat(*[parts(n, q, "n") for q in (1, 2, Q)], parts(sorted_words(n), Q, "s")), size)))
    scored = keyed.join(F.broadcast(watched), ["form", "gram"]).withColumn("score", score(F.col("t"), n))
    return scored.where(F.col("score") >= min_score).select("term_id", *rows.columns, "score")


def score(t: Column, n: Column) -> Column:
    """Greatest of 100 x edit similarity, 95 x sorted-word similarity and 90
    when the name contains the term."""
    whole = F.lit(100.0) * similarity(t, n)
    by_words = F.lit(95.0) * similarity(sorted_words(t), sorted_words(n))
    contained = F.when(F.instr(n, t) > 0, F.lit(90.0)).otherwise(F.lit(0.0))
    return F.greatest(whole, by_words, contained)


def match_names_fuzzy(terms: DataFrame, names: DataFrame, min_score: float = MIN_SCORE, k: int = 5) -> DataFrame:
    """Per search term, the up to ``k`` distinct names scoring at least
    ``min_score``; ties by name.

    ``terms`` has term_id and term; ``names`` has one column offender_name
    (distinct values are taken here).
    """
    folded_terms = terms.select("term_id", fold_for_search("term").alias("t")).where(F.col("t") != "")
    distinct_names = names.select("offender_name").where(F.col("offender_name").isNotNull()).distinct()
    # The distinct names feed the gram index, the gram frequencies and the
    # scoring; a reliable checkpoint computes them (one pass over the
    # notices) once.
    folded_names = reliable_checkpoint(
        distinct_names.select(F.col("offender_name").alias("name_key"), fold_for_search("offender_name").alias("n"))
        .where(F.col("n") != "")
    )
    pairs = fuzzy_candidates(folded_terms, folded_names)
    scored = (
        pairs.join(folded_terms, "term_id")
        .join(folded_names, "name_key")
        .select("term_id", F.col("name_key").alias("offender_name"), score(F.col("t"), F.col("n")).alias("score"))
        .where(F.col("score") >= min_score)
    )
    ranked = top_k(scored, k, [F.desc("score"), F.asc("offender_name")], by=["term_id"])
    return ranked.select("term_id", "rank", "offender_name", "score")


def match_names_substring(terms: DataFrame, prepared: DataFrame, k: int = 5) -> DataFrame:
    """Per term, the first ``k`` distinct names containing it (ignoring
    case, nothing folded), in order of first appearance (lowest source_id).

    Candidates come from the term's rarest gram (or the whole term when it
    is shorter than three characters); an empty term matches every name.
    """
    names = (
        prepared.where(F.col("offender_name").isNotNull())
        .groupBy("offender_name")
        .agg(F.min("source_id").alias("first_seen"))
        .withColumn("low", F.lower("offender_name"))
    )
    t = F.lower(F.col("term"))
    term_rows = terms.where(F.col("term").isNotNull()).select("term_id", t.alias("lt"))
    term_grams = term_rows.where(F.length("lt") > 0).select(
        "term_id", F.explode(F.when(F.length("lt") >= Q, grams(F.col("lt"), Q)).otherwise(F.array(F.col("lt")))).alias("gram")
    )
    # Grams that no term has are dropped before anything is counted or shuffled.
    name_keys = gram_rows(names, "offender_name", {"n": ("low", (1, 2, Q))}).select("offender_name", "gram")
    name_keys = name_keys.join(term_grams.select("gram").distinct(), "gram", "left_semi")
    freq = name_keys.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    rated = term_grams.join(freq, "gram", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    w = Window.partitionBy("term_id").orderBy("freq", "gram")
    rarest = rated.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("term_id", "gram")
    # A name may hold the gram more than once.
    by_gram = rarest.join(name_keys, "gram").select("term_id", "offender_name").distinct()
    candidates = by_gram.join(term_rows, "term_id").join(names, "offender_name").where(F.instr(F.col("low"), F.col("lt")) > 0)
    matched = candidates.select("term_id", "offender_name", "first_seen")
    order = [F.asc("first_seen"), F.asc("offender_name")]
    ranked = top_k(matched, k, order, by=["term_id"]).select("term_id", "rank", "offender_name")
    # An empty term matches every name: it gets the first k names overall,
    # a k-row head keyed by the empty prefix that every name has.
    first_names = top_k(names.select("offender_name", "first_seen"), k, order).select(
        F.substring("offender_name", 1, 0).alias("lt"), "rank", "offender_name"
    )
    empty_terms = term_rows.where(F.length("lt") == 0)
    for_empty = empty_terms.join(F.broadcast(first_names), "lt").select("term_id", "rank", "offender_name")
    return ranked.unionByName(for_empty)


def name_type_counts(prepared: DataFrame) -> DataFrame:
    """Notices and fines per (offender name, infraction type): the only
    detail an offender profile needs, much smaller than the notices."""
    return prepared.groupBy("offender_name", "infraction_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )


def profile_from_counts(matches: DataFrame, counts: DataFrame) -> DataFrame:
    """Per term, the notices of its matched names per infraction type, with
    the term's total notices and total fines on every row."""
    joined = matches.select("term_id", "offender_name").distinct().join(counts, "offender_name")
    per_type = joined.groupBy("term_id", "infraction_type").agg(F.sum("n").alias("notices"), F.sum("amt").alias("amt"))
    w = Window.partitionBy("term_id")
    with_totals = per_type.select(
        "term_id",
        "infraction_type",
        "notices",
        F.sum("notices").over(w).alias("term_notices"),
        F.coalesce(F.sum("amt").over(w), F.lit(0)).cast("decimal(28,2)").alias("term_amount"),
    )
    return with_totals.where(F.col("infraction_type").isNotNull())


def offender_profile(matches: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per term, notices of its matched names counted per infraction type,
    with the term's total notices and total fines on every row.

    The notices are first reduced to one row per (name, type), so a
    dominant offender costs one partial row per map task before the join.
    """
    return profile_from_counts(matches, name_type_counts(prepared))
