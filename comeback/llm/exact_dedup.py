"""Skew-safe exact deduplication: aggregate locally, then by salted digest, then by digest."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.blocks import (
    TextBlock,
    sort_for_determinism,
    to_list_array,
    map_blocks,
    lengths_to_offsets,
)
from comeback.llm.corpus import stored, select_texts

_LOCAL_DEDUP_BYTES = 16 << 20


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Among rows with identical text, the one with the largest id is kept. ``digest`` is an expression
    over ``text`` and defaults to its SHA-256. It is only used to partition rows: all three stages
    compare the full text, so hash collisions never merge different texts. However many duplicates
    a text has, each input block emits one row for it, the second stage spreads those rows over
    ``salts`` groups, and the final stage receives at most ``salts`` rows. A text whose digest
    occurs under a single salt is shuffled only once.

    Null text is treated as empty, and texts may be of any length. Rows with a null id are dropped.
    Fully duplicated rows are all counted and returned, with only one marked as kept. Other columns
    are ignored, and empty input produces an empty result.
    """
    if salts < 1:
        raise ValueError("salts must be positive")
    digest = F.unhex(F.sha2("text", 256)) if digest is None else digest
    rows = select_texts(docs).filter(F.col("doc_id").isNotNull())
    shuffle_keys = {
        "digest": digest,
        "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts)),
    }

    schema = "doc_id long, text string, size long, members array<long>"
    local_groups = map_blocks(
        sort_for_determinism(rows), _group_block_duplicates, schema, _LOCAL_DEDUP_BYTES
    ).withColumns(shuffle_keys)
    flagged_groups = local_groups.join(
        _find_cross_salt_digests(rows.withColumns(shuffle_keys)),
        ["digest", "salt"],
        "left",
    )
    salted = _merge_groups(flagged_groups, "digest", "salt", "text")
    salted = stored(
        salted.withColumn("text", F.expr("if(won AND contested, text, null)")), "salts"
    )

    representatives = salted.filter("won").selectExpr(
        "doc_id", "total AS size", "digest", "text", "group"
    )
    representatives = representatives.withColumnRenamed("group", "salted_group")
    global_groups = _merge_groups(representatives, "digest", "text").selectExpr(
        "salted_group AS group",
        "winner AS keep_id",
        "total AS group_size",
        "won AS won_overall",
    )
    members = salted.join(global_groups, "group").select("*", F.posexplode("members"))
    kept_expr = "won AND won_overall AND pos = 0 AS kept"
    return members.selectExpr(
        "col AS doc_id", "keep_id", "group_size", kept_expr, "digest"
    )


def _group_block_duplicates(block: TextBlock) -> tuple:
    """Group a block by text, returning each group's largest id, text, size and ids (descending)."""
    encoded = block.rows["text"].dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    doc_ids = block.rows["doc_id"].to_numpy()
    members = doc_ids[np.lexsort((~doc_ids, group_ids))]
    sizes = np.bincount(group_ids)
    offsets = lengths_to_offsets(sizes)
    return (
        members[offsets[:-1]],
        encoded.dictionary,
        sizes,
        to_list_array(members, offsets),
    )


def _find_cross_salt_digests(rows: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``salt`` pairs for digests that occur under more than one salt."""
    salts_by_digest = rows.groupBy("digest").agg(F.collect_set("salt").alias("salts"))
    cross_salt_digests = salts_by_digest.filter(F.size("salts") > 1).hint("merge")
    return cross_salt_digests.selectExpr(
        "digest", "explode(salts) AS salt", "true AS contested"
    )


def _merge_groups(groups: DataFrame, *key_cols: str) -> DataFrame:
    """Add each key's largest id (``winner``) and ``total`` size, and flag its top row (``won``).

    The added ``group`` column identifies the merged group without carrying its text.
    """
    by_id_desc = Window.partitionBy(*key_cols).orderBy(F.desc("doc_id"))
    full_frame = by_id_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = groups.withColumns(
        {
            "winner": F.max("doc_id").over(full_frame),
            "total": F.sum("size").over(full_frame),
            "won": F.row_number().over(by_id_desc) == 1,
        }
    )
    return merged.withColumn(
        "group", F.struct("winner", F.xxhash64("text").alias("version"))
    )
