"""Exact similarity joins and frequent pair mining without a full cross join."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.operators.lookups import prepare_for_skew_join
from quaymart.operators.ranking import with_running_totals
from quaymart.operators.sets import repartition_without_coalescing, union_all
from quaymart.sources.scratch import discard, materialize, materialize_with_metrics

MAX_EDITS = 2
_NUM_SEGMENTS = 5

# A layout holds the two omitted segments, the length difference between the texts, and the shift of the
# substring between those segments in the longer text. If the segments are not adjacent, each has at most one edit.
_OMITTED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_INDEX_LAYOUTS = [(first, second, 0, 0) for first, second in _OMITTED_SEGMENT_PAIRS]
_PROBE_LAYOUTS = [
    (first, second, length_diff, shift)
    for first, second in _OMITTED_SEGMENT_PAIRS
    for length_diff in range(MAX_EDITS + 1)
    for shift in (-1, 0, 1)
    if (shift == 0 if second == first + 1 else abs(length_diff - shift) <= 1)
]

# A signature bucket with more texts than this is subdivided before its texts are compared.
HOT_BUCKET_THRESHOLD = 500

# Groups with more items than this are split into tiles to spread pair generation over several tasks.
TILE_SIZE = 1000


def find_near_duplicates(
    texts: DataFrame,
    blocking_key: str,
    text: str,
    max_bucket_size: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find all pairs of different texts that share a `blocking_key` and have an edit distance of at most two.

    `texts` must be distinct. Returns `blocking_key`, `text_a`, `text_b` and `edit_distance`, one row per pair.

    The shorter text is split into five segments. Two edits can affect at most two of them, and the
    other three appear in the longer text at nearly the same offsets, so only texts that match on
    three segments are compared. Hot buckets, caused for example by a common first name, are
    subdivided by recursively splitting the two omitted segments. This introduces no false negatives.
    """
    join_keys = [blocking_key, "signature"]
    candidates = []
    texts = repartition_without_coalescing(texts, blocking_key, text)
    shorter, longer = (
        texts.selectExpr(
            blocking_key, f"{text} AS {side}", "0L AS signature", f"{text} AS rest"
        )
        for side in ("text_a", "text_b")
    )
    while True:
        shorter, longer = _with_signatures(shorter, _INDEX_LAYOUTS), _with_signatures(
            longer, _PROBE_LAYOUTS
        )
        bucket_sizes = (
            shorter.filter(F.length("rest") > MAX_EDITS).groupBy(*join_keys).count()
        )
        hot_buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(F.col("count") > max_bucket_size), crowds=F.count("*")
        )
        # Spark's size estimate ignores that each text was exploded into many rows, so force a sort-merge join.
        candidates.append(
            longer.drop("rest").join(
                shorter.join(hot_buckets, join_keys, "left_anti").hint("merge"),
                join_keys,
            )
        )
        if not metrics["crowds"]:
            break
        shorter, longer = (
            materialize(side.join(hot_buckets, join_keys, "left_semi").distinct())
            for side in (shorter, longer)
        )
    return (
        union_all(candidates)
        .filter(
            "length(text_a) < length(text_b) OR (length(text_a) = length(text_b) AND text_a < text_b)"
        )
        .select(
            blocking_key,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDITS).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
        .distinct()
    )


def _with_signatures(
    texts: DataFrame, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each layout, hash three segments of `rest` into the signature and keep the other two as `rest`."""

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * size div {_NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    layout_structs = ", ".join(f"struct{layout}" for layout in layouts)
    hashed_parts = ", ".join(
        [
            substring_sql("0", "cut1"),
            substring_sql("cut2", "cut3"),
            substring_sql("cut4", "length(rest)"),
        ]
    )
    return (
        texts.selectExpr(
            "*", f"inline(array({layout_structs})) AS (first, second, longer_by, shift)"
        )
        .withColumn("size", F.expr("length(rest) - longer_by"))
        .selectExpr(
            "*",
            f"{segment_start_sql('first')} AS cut1",
            f"{segment_start_sql('first + 1')} + shift AS cut2",
            f"{segment_start_sql('second')} + shift AS cut3",
            f"{segment_start_sql('second + 1')} + longer_by AS cut4",
        )
        .filter("size >= 0 AND cut1 <= cut2 AND cut3 <= cut4")
        .withColumn(
            "signature",
            F.expr(f"xxhash64(signature, size, first, second, {hashed_parts})"),
        )
        .withColumn(
            "rest",
            F.expr(
                f"{substring_sql('cut1', 'cut2')} || {substring_sql('cut3', 'cut4')}"
            ),
        )
        .select(*texts.columns)
    )


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find all pairs `item_a < item_b` that share at least `min_baskets` baskets, with the count as `pair_baskets`.

    `basket_items` holds distinct `(basket, item)` rows and is scanned several times, so it should be materialized.

    Very large baskets are too expensive to expand into pairs but must still be counted, so each item's
    `min_baskets - 1` largest baskets are excluded from candidate generation. The smallest basket that a
    frequent pair shares is excluded for neither item, so no pair is missed. This is prefix filtering (Bayardo,
    Ma and Srikant, "Scaling up all pairs similarity search", 2007). If a basket is still oversized,
    only items that share additional baskets are paired. Baskets that were not fully expanded are
    counted by lookup.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    multi_item_baskets = basket_items.join(
        prepare_for_skew_join(basket_sizes), "basket"
    )
    ranked = materialize(
        with_running_totals(
            multi_item_baskets, [F.desc("size"), "basket"], ["item"], place=F.lit(1)
        )
        .filter(F.col("place_overall") >= min_baskets)
        .selectExpr("basket", "item", "place", "place_overall AS uses")
    )
    levels = _group_by_shared_baskets(ranked, min_baskets)
    candidates = materialize(
        _pair_up(union_all(levels).filter("NOT crowded"), tile_size)
    )
    discard(*levels[1:])

    # Each excluded or oversized basket is known to contain one item of the pair, so look up the other.
    directed_pairs = candidates.selectExpr(
        "item_a",
        "item_b",
        "stack(2, item_a, item_b, uses_a <= uses_b, item_b, item_a, uses_b < uses_a) AS (item, other, is_rarer)",
    )
    excluded_probes = directed_pairs.join(
        ranked.filter(F.col("place") < min_baskets), "item"
    )
    oversized_baskets = (
        levels[0].filter("crowded").selectExpr("item", "baskets[0] AS basket")
    )
    oversized_probes = directed_pairs.filter("is_rarer").join(oversized_baskets, "item")
    probes = (
        union_all([excluded_probes, oversized_probes])
        .groupBy("item_a", "item_b", "basket")
        .agg(F.min("other").alias("item"))
    )
    matches = probes.join(ranked, ["basket", "item"], "left_semi").selectExpr(
        "item_a", "item_b", "1L AS counted"
    )
    return (
        matches.unionByName(candidates.select("item_a", "item_b", "counted"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("counted").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_baskets)
    )


def _group_by_shared_baskets(ranked: DataFrame, min_baskets: int) -> list[DataFrame]:
    """Group items by shared `baskets`, returning one materialized level for one basket, the next for two, and so on.

    A group is oversized (`crowded`) if it has more pairs than its items have larger baskets left to share. It is then
    split by those baskets at the next level. At the last level every pair is frequent, so no work is wasted.
    """
    members = ranked.filter(F.col("place") >= min_baskets).selectExpr(
        "array(basket) AS baskets", "* EXCEPT (basket)"
    )
    levels = []
    for baskets_needed in reversed(range(min_baskets)):
        is_oversized = F.expr(
            f"{baskets_needed} > 0 AND count(*) / 2 * (count(*) - 1) > sum(place - {baskets_needed}) AS crowded"
        )
        groups = (
            members.groupBy("baskets")
            .agg(F.count("*").alias("size"), is_oversized)
            .filter("size > 1")
        )
        level, metrics = materialize_with_metrics(
            members.join(prepare_for_skew_join(groups), "baskets"),
            crowded=F.count_if("crowded"),
        )
        levels.append(level)
        if not metrics["crowded"]:
            break
        larger_basket_ranks = f"explode(sequence({baskets_needed}, place - 1)) AS place"
        larger_baskets = level.filter("crowded").selectExpr(
            "baskets", "item", larger_basket_ranks
        )
        members = larger_baskets.join(ranked, ["item", "place"]).selectExpr(
            "array_append(baskets, basket) AS baskets", "item", "place", "uses"
        )
    return levels


def _pair_up(groups: DataFrame, tile_size: int) -> DataFrame:
    """Generate the distinct pairs within groups, with each pair's number of fully expanded baskets as `counted`."""
    tiled = groups.withColumn("tiles", F.ceil(F.col("size") / tile_size)).selectExpr(
        "*",
        "pmod(xxhash64(item), tiles) AS own_tile",
        "explode(sequence(0L, tiles - 1)) AS other_tile",
    )
    left = tiled.selectExpr(
        "baskets",
        "own_tile AS row",
        "other_tile AS col",
        "item AS item_a",
        "uses AS uses_a",
    )
    right = tiled.selectExpr(
        "baskets",
        "other_tile AS row",
        "own_tile AS col",
        "item AS item_b",
        "uses AS uses_b",
    )
    return (
        left.join(right.hint("merge"), ["baskets", "row", "col"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b", "uses_a", "uses_b")
        .agg(F.count_if(F.size("baskets") == 1).alias("counted"))
    )
