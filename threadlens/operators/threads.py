"""Reply chains: each comment's thread root and depth, by pointer jumping.

Every comment starts pointing at its parent, one hop away. Each round replaces a
pointer by the pointer of the comment it points at and adds up the hops, so the
distance covered doubles per round and a chain of depth d resolves in about
log2(d) rounds, each one equi-join. A comment is settled once its pointer reaches
a top-level comment (root found) or a comment whose parent is not in the table
(root not found). Chains have no cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounds cover 2**rounds hops; 64 rounds exceed any chain a table can hold.
MAX_ROUNDS = 64


def reply_depth(comments: DataFrame) -> DataFrame:
    """``(comment_id, root_id, depth, root_found)`` for one row per comment.

    ``root_found`` is false when the chain reaches a parent id naming no comment;
    then ``root_id`` is null and ``depth`` counts hops to the last comment found.
    Top-level comments are settled from the start and take part in no lookup of a
    parent. Each round writes only the comments that were still open to the session's
    checkpoint folder, so a lost executor recomputes one round, not all.
    """
    here = [F.col("comment_id"), F.col("comment_id").alias("ptr"), F.lit(0).alias("dist")]
    top_level = comments.where("parent_id is null").select(*here, F.lit(True).alias("found"))
    known = comments.select(F.col("comment_id").alias("_known"))
    replies = comments.where("parent_id is not null").select("comment_id", "parent_id")
    has_parent = F.col("_known").isNotNull()
    state = (
        replies.join(known, F.col("parent_id") == F.col("_known"), "left")
        .select(
            "comment_id",
            # A comment whose parent is missing is settled and points at itself.
            F.when(has_parent, F.col("parent_id")).otherwise(F.col("comment_id")).alias("ptr"),
            has_parent.cast("int").alias("dist"),
            (~has_parent).alias("done"),
            F.lit(False).alias("found"),
        )
        .checkpoint()
    )
    settled = top_level.unionByName(state.where("done").drop("done"))
    for _ in range(MAX_ROUNDS):
        open_ = state.where("not done").drop("done")
        if open_.isEmpty():
            break
        pointed_at = settled.withColumn("done", F.lit(True)).unionByName(open_.withColumn("done", F.lit(False)))
        target = pointed_at.select(*(F.col(c).alias(f"_t_{c}") for c in pointed_at.columns))
        state = (
            open_.join(target, F.col("ptr") == F.col("_t_comment_id"))
            .select(
                "comment_id",
                F.col("_t_ptr").alias("ptr"),
                (F.col("dist") + F.col("_t_dist")).alias("dist"),
                F.col("_t_done").alias("done"),
                F.col("_t_found").alias("found"),
            )
            .checkpoint()
        )
        settled = settled.unionByName(state.where("done").drop("done"))
    else:
        raise RuntimeError("reply chains did not resolve; the parent links may contain a cycle")
    return settled.select(
        "comment_id",
        F.when(F.col("found"), F.col("ptr")).alias("root_id"),
        F.col("dist").cast("int").alias("depth"),
        F.col("found").alias("root_found"),
    )
