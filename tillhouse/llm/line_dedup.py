"""Removing lines that repeat an earlier line exactly or nearly, with built-in functions only.

A line is named by its ``place``, the pair of ``doc_id`` and ``line_no``. Places are ordered, so
the smallest place of a component is the line that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ltrim,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import prepare_texts, work_table
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.union_find import find_roots, with_roots
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join

PLACE = ("doc_id", "line_no")
# Testing a line's sketch against this many others is cheaper than indexing its rare shingles.
FEW_OUTSIDERS = 1_000


def dedup_lines(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the first line of each group of lines that are linked by being alike.

    Lines end at a line feed and are compared as written, within and across documents. Returns
    ``doc_id``, ``n_lines``, ``n_removed``, the ``text`` that is left, and ``has_lines``: whether
    any of that is not blank.

    Equal lines are merged first. The others are put in buckets by MinHash bands, every link is
    verified by exact Jaccard similarity, and union-find makes components of the links. The
    components are those that comparing all pairs of each bucket would give, without doing so.

    Blank lines are layout and always stay. A null or empty text has no lines. Rows without an id
    are left out, rows that share an id count once, other columns are ignored, and an empty table
    gives no rows.
    """
    corpus = prepare_texts(docs)
    firsts = work_table(_get_distinct_lines(corpus, likeness))
    followers = (
        _find_near_duplicate_lines(corpus, firsts, likeness)
        .select("node.*")
        .toDF("doc_id", "follower")
    )
    # Lists do not shrink by partial aggregation, so their items are brought together first.
    numbers = union_all([firsts.select("place.*"), followers]).repartition("doc_id")
    staying = array_except(collect_list("line_no"), collect_list("follower"))
    chosen = (
        numbers.groupBy("doc_id")
        .agg(staying.alias("chosen"))
        .filter("size(chosen) > 0")
    )

    lines = when(col("text") != "", F.split("text", "\n")).otherwise(array())
    split = corpus.join(chosen, "doc_id", "left").select(
        "doc_id", "chosen", lines.alias("lines")
    )
    blanks = array_compact(
        transform("lines", lambda line, at: when(_is_blank(line), at))
    )
    kept = sort_array(concat(coalesce("chosen", array()), blanks))
    return split.withColumn("kept", kept).select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_removed"),
        array_join(transform("kept", lambda at: col("lines")[at]), "\n").alias("text"),
        isnotnull("chosen").alias("has_lines"),
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\x0b\x0c\r")) == ""


def _lines(corpus: DataFrame) -> DataFrame:
    lines = corpus.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(~_is_blank(col("line")))


def _get_distinct_lines(corpus: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """The first ``place`` and the ``buckets`` of each distinct line, told by a 128-bit hash."""
    digest = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    equals = _lines(corpus).withColumns(digest).groupBy(*digest)
    firsts = equals.agg(F.min(struct(*PLACE, "line")).alias("first")).select(
        *digest, "first.*"
    )
    banded = likeness.band_keys(firsts, "line", [*digest, *PLACE])
    return banded.select(struct(*PLACE).alias("place"), "buckets")


def _find_near_duplicate_lines(
    corpus: DataFrame, firsts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """(``node``, ``root``) for each distinct line that is linked to an earlier one.

    Every line is compared with one pivot in each of its buckets, which settles most of them. After
    that only lines of one bucket that still lie in different components need comparing. Both times
    a pair is made only if the lines' sketches allow that they are alike.
    """
    members = _find_shared_buckets(firsts)
    places = (
        members.select("place.*", "count")
        .groupBy(*PLACE)
        .agg(F.max("count").alias("largest"))
    )
    found = _join_line_text(corpus, work_table(places))
    lines = found.select(struct(*PLACE).alias("place"), "line")
    # Where buckets hold just two lines, sketching both would cost more than comparing them.
    sketches = likeness.sketches(
        found.filter("largest > 2").repartition(*PLACE), "line", PLACE
    )
    sketches = work_table(sketches.select(struct(*PLACE).alias("place"), "sketch"))

    # The most typical line of a bucket is alike to the most others. Ties are drawn per bucket.
    drawn = F.max(struct("company", xxhash64("bucket", "place"), "place"))["place"]
    pivots = members.groupBy("bucket").agg(drawn.alias("pivot"))
    others = work_table(
        lookup_join(members, {"bucket": pivots}).filter("place != pivot")
    )
    star = others.select(least("pivot", "place"), greatest("pivot", "place")).toDF(
        "a", "b"
    )
    roots = find_roots(
        _verify_candidate_pairs(
            _join_pair_values(star.distinct(), sketches, "left"), lines, likeness
        )
    )

    placed = with_roots(others.filter("count > 2"), "place", roots)
    placed = placed.selectExpr(
        "bucket AS key", "place", "root", "true AS indexed", "0L AS rank"
    )
    unsettled = _filter_unresolved_keys(work_table(placed))
    if unsettled.isEmpty():
        return roots
    is_crowded = col("outsiders") > FEW_OUTSIDERS
    if not unsettled.filter(is_crowded).isEmpty():
        crowded = unsettled.filter(is_crowded).select("place", "root").distinct()
        by_shingle = _filter_unresolved_keys(
            _build_prefix_filter_keys(crowded.join(lines, "place"), likeness)
        )
        unsettled = unsettled.filter(~is_crowded).unionByName(by_shingle)
    pairs = _find_cross_component_pairs(
        unsettled.join(sketches, "place"), likeness.bands
    )
    return find_roots(
        roots.toDF("a", "b").unionByName(
            _verify_candidate_pairs(pairs, lines, likeness)
        )
    )


def _find_shared_buckets(firsts: DataFrame) -> DataFrame:
    """(``bucket``, its ``count``, ``place``) for the buckets that hold more than one line.

    A line's ``company`` is the total size of its buckets.
    """
    filed = firsts.select("place", explode("buckets").alias("bucket"))
    shared = work_table(filed.groupBy("bucket").count().filter("count > 1"))
    members = lookup_join(
        prune_history(filed, shared, "bucket"), {"bucket": shared}, counted_on=filed
    )
    company = F.sum("count").over(Window.partitionBy("place.doc_id", "place.line_no"))
    return work_table(
        members.select("bucket", "count", "place", company.alias("company"))
    )


def _join_line_text(corpus: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``line`` to each of the given places. Few other lines are shuffled."""
    holders = prune_history(corpus, places, "doc_id")
    return work_table(
        prune_history(_lines(holders), places, *PLACE).join(places, list(PLACE))
    )


def _join_pair_values(
    pairs: DataFrame, per_place: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add what a table (``place``, value) says of both ends, as ``of_a`` and ``of_b``."""
    return lookup_join(
        pairs, {end: per_place.toDF(end, f"of_{end}") for end in "ab"}, how
    )


def _verify_candidate_pairs(
    sketched: DataFrame, lines: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Of the pairs (``a``, ``b``) with their sketches, if any, those whose lines are alike."""
    allowed = likeness.may_be_alike(col("of_a"), col("of_b"))
    possible = sketched.filter(isnull("of_a") | isnull("of_b") | allowed)
    pairs = work_table(possible.select("a", "b").distinct())
    return likeness.verified(_join_pair_values(pairs, lines), "of_a", "of_b")


def _filter_unresolved_keys(keyed: DataFrame) -> DataFrame:
    """The rows (``key``, ``place``, ``root``, ``indexed``) of the keys that may yet give a link.

    Adds the root of the key's largest component as ``main``, and the number of ``outsiders``.
    """
    components = keyed.groupBy("key", "root").agg(
        count("*").alias("size"), bool_or("indexed").alias("indexed")
    )
    keys = components.groupBy("key").agg(
        F.max(struct("size", "root"))["root"].alias("main"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        bool_or("indexed").alias("indexed"),
    )
    open_keys = keys.filter("outsiders > 0 AND indexed").drop("indexed")
    return work_table(lookup_join(keyed, {"key": open_keys}))


def _build_prefix_filter_keys(lines: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Keys to replace a bucket in which many lines are unlike, such as variants of one template.

    Two alike lines share one of their rarest shingles, and the shorter one is ``indexed`` by it.
    That is the prefix filter of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (WWW 2008).
    """
    sets = lines.withColumn("shingles", likeness.shingles(col("line")))
    each = explode_outer("shingles").alias("shingle")
    shingles = work_table(
        sets.select("place", "root", size("shingles").alias("size"), each)
    )
    counted = lookup_join(shingles, {"shingle": shingles.groupBy("shingle").count()})
    rarer = (
        row_number().over(Window.partitionBy("place").orderBy("count", "shingle")) - 1
    )
    ranked = counted.withColumn("rest", (col("size") - rarer) / col("size") + 1e-9)
    threshold = likeness.threshold
    indexed = (col("rest") >= 2 * threshold / (1 + threshold)).alias("indexed")
    prefixes = ranked.filter((col("rest") >= threshold) & (col("count") > 1))
    keys = prefixes.withColumnsRenamed({"shingle": "key", "count": "rank"})
    return work_table(keys.select("key", "place", "root", indexed, "rank"))


def _find_cross_component_pairs(contested: DataFrame, remembered: int) -> DataFrame:
    """The pairs of places that share a key but not a component, with their sketches.

    The lines of a key's main component meet only the outsiders, never each other. Each line
    carries its first few keys by ``rank``, and a pair that has met under one is not made again.
    """
    in_order = Window.partitionBy("place").orderBy("rank", "key")
    leading = when(row_number().over(in_order) <= remembered, col("key"))
    earlier = collect_list("leading").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = work_table(
        contested.withColumn("leading", leading).withColumn("earlier", earlier)
    )

    def side(end: str, lines: DataFrame, number: Column) -> DataFrame:
        own = lines.select(
            "key", number, "place", "root", "sketch", "earlier", "indexed"
        )
        details = (f"{name}_{end}" for name in ("root", "of", "met", "indexed"))
        return own.toDF("key", "side", end, *details)

    # Outsiders ask on side 0, where all answer; the others on side 1, where only outsiders do.
    in_main = (col("root") == col("main")).cast("int")
    asking = side("a", rows, in_main)
    asked = side("b", rows.filter("indexed"), explode(sequence(lit(0), 1 - in_main)))
    # Two indexed outsiders would each find the other.
    met = asking.join(asked, ["key", "side"]).filter(
        "side = 1 OR NOT indexed_a OR a < b"
    )
    new = met.filter("NOT arrays_overlap(met_a, met_b) AND root_a != root_b")
    return new.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})
