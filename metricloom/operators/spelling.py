"""Exact edit-distance similarity join that avoids comparing all pairs.

If a string is split into ``max_edits + 1`` q-grams, at least one appears unchanged in any match.
The lengths differ by at most ``max_edits``, and the edits on either side bound how far the q-gram
can shift (Li, Deng, Wang and Feng, 2011). Each string is therefore indexed by its own q-grams and
probes for those it could share with a match of equal or greater length. Strings that share no
posting list exceed the distance threshold.

A frequent q-gram, such as a chain's name, produces an oversized posting list. Instead of generating
pairs from that list, the q-gram and the list's common prefix and suffix are removed from its
strings, which preserves every match. The remainders are indexed again until the lists are short or
the remainders are so short that they all match. The candidate count thus grows with the number of
strings and matches, not quadratically with the size of any list.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import all_not_null, quoted
from metricloom.operators.components import connected_components
from metricloom.operators.dedup import group_by_hashed_keys
from metricloom.operators.joins import salted_join
from metricloom.sources.scratch import materialize

# A posting list is paired directly if its index or probe side has at most this many strings.
SHORT_LIST = 32

# Role of an index posting. A probe posting's role is how much longer the match it looks for is.
_OWN = -1


def distinct_spellings(
    df: DataFrame, id_col: str, text_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on non-null text and key columns, returning the minimum id and ``n_copies``."""
    columns = [*by, *text_cols]
    grouped = group_by_hashed_keys(df.filter(all_not_null(columns)), columns)
    counts = grouped.agg(
        F.min(quoted(id_col)).alias(id_col), F.count("*").alias("n_copies")
    )
    return counts.select(*map(quoted, [id_col, *columns, "n_copies"]))


def edit_distance_pairs(
    df: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    max_edits: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` with equal ``by`` keys and ``distance <= max_edits``.

    The distance is the Levenshtein distance in code points, summed over ``text_cols``. Rows with a
    null id, key or text never match. Exact duplicates all pair with each other, so deduplicate
    first with :func:`distinct_spellings`.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    valid_rows = df.filter(all_not_null([id_col, *by, *text_cols])).select(
        F.monotonically_increasing_id().alias("number"),
        F.col(quoted(id_col)).alias("id"),
        F.struct(F.lit(0), *map(quoted, by)).alias("key"),
        F.array(*map(quoted, text_cols)).alias("texts"),
    )
    rows = materialize(valid_rows)
    # The distance after concatenation is at most the sum over the columns, so no match is lost.
    concatenated = rows.select("number", F.xxhash64("key"), F.array_join("texts", "\n"))
    pairs = candidate_pairs(
        concatenated.toDF("number", "list", "rest"), max_edits
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            rows.toDF(side, f"id_{side}", f"key_{side}", f"texts_{side}"), side
        )
    distances = (
        F.nullif(
            F.levenshtein(pairs.texts_a[i], pairs.texts_b[i], max_edits), F.lit(-1)
        )
        for i in range(len(text_cols))
    )
    verified = pairs.filter(pairs.key_a == pairs.key_b).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        sum(distances).alias("distance"),
    )
    return verified.filter(F.col("distance") <= max_edits)


def cluster_by_edit_distance(
    df: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    max_edits: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cluster rows and return each id with its ``group_id``, ``group_size`` and ``n_links``.

    A group is a connected component of :func:`edit_distance_pairs`, identified by its minimum id.
    Exact duplicates count as linked, but their pairs are never generated.
    """
    spellings = materialize(distinct_spellings(df, id_col, text_cols, by))
    edges = materialize(
        edit_distance_pairs(spellings, id_col, text_cols, max_edits, by)
    )
    nodes = spellings.withColumnsRenamed({id_col: "node"})
    copy_counts = nodes.select("node", "n_copies")

    symmetric_edges = edges.select("id_a", "id_b").union(edges.select("id_b", "id_a"))
    neighbour_counts = (
        symmetric_edges.toDF("node", "other")
        .join(copy_counts.toDF("other", "n_copies"), "other")
        .groupBy("node")
        .agg(F.sum("n_copies").alias("n_others"))
    )
    components = nodes.join(connected_components(edges, "id_a", "id_b"), "node", "left")
    clustered = materialize(
        components.join(neighbour_counts, "node", "left")
        .withColumn("group_id", F.coalesce("root", "node"))
        .withColumn("n_links", F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0)))
    )
    sizes = clustered.groupBy("group_id").agg(F.sum("n_copies").alias("group_size"))
    keys = [*by, *text_cols]
    output_cols = ["group_id", "group_size", "n_links"]
    lookup = salted_join(clustered, sizes, ["group_id"]).select(
        *map(quoted, keys), *output_cols
    )
    return salted_join(
        df.select(*map(quoted, [id_col, *keys])), lookup, keys, "left"
    ).select(
        quoted(id_col),
        F.coalesce("group_id", quoted(id_col)).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def candidate_pairs(df: DataFrame, max_edits: int) -> DataFrame:
    """Return the row numbers ``a`` and ``b`` of candidate matches within each ``list``.

    ``df`` has columns ``number, list, rest``. A pair appears once per shared posting list.
    """
    entries = df.withColumns(
        {"entry": F.col("number"), "had_role": F.lit(None).cast("int")}
    )
    pair_dfs, is_index = [], F.col("role") == _OWN
    while True:
        postings = _postings(entries, max_edits)
        min_side_size = F.least(F.count_if(is_index), F.count_if(~is_index))
        list_stats = postings.groupBy("list").agg(
            ((min_side_size > 0) & (F.min("number") < F.max("number"))).alias(
                "is_shared"
            ),
            ((min_side_size > SHORT_LIST) & (F.max("size") > 0)).alias("is_crowded"),
        )
        lists = materialize(list_stats.filter(F.col("is_shared")).drop("is_shared"))
        # Join the strings back after filtering, as only a few postings are in a shared list.
        shared = postings.join(lists, "list").join(
            entries.select("entry", "rest"), "entry"
        )
        remainder = F.overlay("rest", F.lit(""), F.col("start") + 1, "size").alias(
            "rest"
        )
        members = materialize(
            shared.select("list", "is_crowded", "number", "role", remainder)
        )
        pair_dfs.append(_close_pairs(members.filter(~F.col("is_crowded")), max_edits))
        if lists.filter(F.col("is_crowded")).isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        entries = materialize(
            _strip_common_affixes(members.filter(F.col("is_crowded")))
        )


def _postings(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return each entry's q-gram postings with their ``list`` key, ``start`` and ``size``."""
    parts = range(max_edits + 1)
    # It is enough to probe for the q-gram preceded by equal numbers of edits and q-grams.
    qgram_specs = [(_OWN, part, 0) for part in parts] + [
        (length_diff, part, shift)
        for length_diff in parts
        for part in parts
        for shift in range(-part, part + 1)
        if abs(shift + length_diff) <= max_edits - part
    ]
    spec_array = F.array(*(F.struct(*map(F.lit, spec)) for spec in qgram_specs))
    role, part, start, size = map(F.col, ("role", "part", "start", "size"))
    length = F.col("length") + F.greatest(role, F.lit(0))
    begin, end = (
        F.floor(length * n / len(parts)).cast("int") for n in (part, part + 1)
    )
    qgrams = (
        entries.withColumn("length", F.length("rest"))
        .select("*", F.inline(spec_array).alias("role", "part", "shift"))
        .withColumns({"start": begin + F.col("shift"), "size": end - begin})
    )
    in_bounds = (start >= 0) & (start + size <= F.col("length"))
    # The first q-gram of a very short string is empty, so it alone finds every match.
    is_needed = (part == 0) | (length > max_edits)
    list_key = F.xxhash64("list", length, part, F.col("rest").substr(start + 1, size))
    postings = qgrams.filter(
        in_bounds & is_needed & (F.coalesce("had_role", role) == role)
    )
    return postings.select(list_key.alias("list"), "entry", "number", role, start, size)


def _close_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    postings = members.select("list", "number", "role", "rest")
    is_index = F.col("role") == _OWN
    index_side = postings.filter(is_index).drop("role").toDF("list", "a", "rest_a")
    pairs = index_side.join(
        postings.filter(~is_index).toDF("list", "b", "role", "rest_b"), "list"
    )
    # Equal-length strings match in both directions, so keep only one.
    deduplicated = pairs.filter((F.col("role") > 0) | (F.col("a") < F.col("b")))
    return deduplicated.filter(
        F.levenshtein("rest_a", "rest_b", max_edits) >= 0
    ).select("a", "b")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each oversized list's common prefix and suffix and return its rows as new entries."""
    text = F.col("rest")
    reversed_text = F.reverse("rest")
    prefix_len = _common_prefix_length(F.min(text), F.max(text))
    suffix_len = F.least(
        _common_prefix_length(F.min(reversed_text), F.max(reversed_text)),
        F.min(F.length(text)) - prefix_len,
    )
    affix_lengths = members.groupBy("list").agg(
        prefix_len.alias("head"), suffix_len.alias("tail")
    )
    stripped = text.substr(
        F.col("head") + 1, F.length(text) - F.col("head") - F.col("tail")
    )
    return salted_join(members, affix_lengths, ["list"]).select(
        "number",
        "list",
        stripped.alias("rest"),
        F.monotonically_increasing_id().alias("entry"),
        F.col("role").alias("had_role"),
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the length of the prefix shared by two strings and all that sort between them."""
    char_matches = F.zip_with(
        F.split(one, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")
    return F.when(first_mismatch > 0, first_mismatch - 1).otherwise(F.length(one))
