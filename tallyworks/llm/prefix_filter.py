"""Prune candidate pairs in large neighbourhoods with prefix filtering, without losing any match.

Each document's shingles are sorted in the same order, least frequent in the neighbourhood first.
Two documents have no overlap before their first shared shingle, so it must occur early enough in
both to allow the overlap a match requires (Xiao, Wang, Lin and Yu, 2008). Near duplicates differ by
rare shingles, so this splits them into small groups that share an edit.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.arithmetic import truncated_divide
from tallyworks.functions.columns import alias_columns
from tallyworks.workspace import Materializer

# Shingles found in more than this fraction of a neighbourhood would all produce nearly the same
# group, so they are treated as a single shingle.
COMMON_SHINGLE_FRACTION = 0.1

_GROUP_KEY = ["neighbourhood", "shingle"]


def find_candidate_groups(
    members: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return candidate groups as rows of ``group``, ``member``, ``seeks`` and ``is_partner``.

    ``members`` has ``neighbourhood``, the key ``member``, the shingle set ``size`` and ``novel``,
    the shingles outside the set treated as common to the neighbourhood. ``probes`` holds the member
    keys to find matches for. If a probe matches a member, they share a group in which ``seeks`` is
    true for the probe and ``is_partner`` is true for the member.
    """
    probe_flags = probes.distinct().withColumn("is_seeker", lit(True))
    prefixes = materialize(
        _compute_prefixes(members, threshold, materialize).join(
            probe_flags, "member", "left"
        )
    )
    size_bounds = prefixes.groupBy(_GROUP_KEY).agg(
        *alias_columns(
            documents=count("*"),
            smallest=F.min("size"),
            sought_up_to=F.max(when(col("is_seeker"), col("largest_partner"))),
        )
    )
    size_bounds = materialize(
        size_bounds.filter("documents > 1 AND smallest <= sought_up_to")
    )
    should_probe = expr("is_seeker IS TRUE AND smallest <= largest_partner AS seeks")
    memberships = materialize(
        prefixes.join(size_bounds, _GROUP_KEY)
        .select(
            *_GROUP_KEY,
            "member",
            should_probe,
            expr("size <= sought_up_to AS is_partner")
        )
        .filter("seeks OR is_partner")
        .distinct()
    )
    # Shingles from the same edit produce identical groups. Deduplicate them by content hash.
    content_cols = ("member", "seeks", "is_partner")
    group_ids = memberships.groupBy(_GROUP_KEY).agg(
        bit_xor(xxhash64(*content_cols)).alias("group")
    )
    return (
        memberships.join(materialize(group_ids), _GROUP_KEY)
        .select("group", *content_cols)
        .distinct()
    )


def _compute_prefixes(
    members: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Return one row per document and shingle that could be the first it shares with a match.

    ``largest_partner`` is the maximum set size of such a match. Common shingles are encoded as 0.
    """
    postings = members.select("*", explode_outer("novel").alias("shingle"))
    neighbourhood_sizes = members.groupBy("neighbourhood").agg(
        count("*").alias("crowd")
    )
    is_rare = col("count") <= greatest(COMMON_SHINGLE_FRACTION * col("crowd"), lit(1))
    counts = postings.dropna(subset="shingle").groupBy(_GROUP_KEY).count()
    rare_shingles = materialize(
        counts.join(materialize(neighbourhood_sizes), "neighbourhood")
        .filter(is_rare)
        .drop("crowd")
    )

    sort_key = when(isnotnull("count"), struct("count", "shingle"))
    common_sentinel = struct(
        *alias_columns(count=lit(None).cast("long"), shingle=lit(0).cast("long"))
    )
    sorted_shingles = (
        postings.join(rare_shingles, _GROUP_KEY, "left")
        .groupBy("neighbourhood", "member", "size")
        .agg(
            concat(sort_array(collect_set(sort_key)), array(common_sentinel)).alias(
                "order"
            )
        )
        .select(
            "neighbourhood",
            "member",
            "size",
            posexplode("order").alias("place", "first"),
        )
    )
    size = col("size")
    max_overlap = col("size") - col("place")
    numerator, denominator = threshold.as_integer_ratio()
    max_partner_size = (
        truncated_divide(max_overlap * (denominator + numerator), numerator) - size
    )
    is_shared = ~col("first.count").eqNullSafe(1)
    return sorted_shingles.filter(
        is_shared & (max_overlap * denominator >= size * numerator)
    ).select(
        "neighbourhood",
        "first.shingle",
        "member",
        "size",
        max_partner_size.alias("largest_partner"),
    )
