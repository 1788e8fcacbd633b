"""Resolve the relationships between record ids, document ids and lookup ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from indexloom.functions.ids import MAX_ID_BYTES, doc_id
from indexloom.operators.graph import connected_components
from indexloom.operators.skew import lookup_join
from indexloom.storage.scratch import materialize


def build_id_table(source: DataFrame, id_field: str) -> DataFrame:
    """Return each record id with its byte length, document id and row count, so hashed ids can be traced back."""
    n_bytes = octet_length(id_field)
    id_counts = (
        source.filter(col(id_field).isNotNull())
        .groupBy(id_field)
        .agg(count("*").alias("n_rows"))
    )
    return id_counts.select(
        id_field,
        n_bytes.alias("n_bytes"),
        (n_bytes > MAX_ID_BYTES).alias("hashed"),
        doc_id(col(id_field)).alias("doc_id"),
        "n_rows",
    )


def find_lookup_groups(source: DataFrame, id_field: str) -> DataFrame:
    """Group lookup ids connected by shared records, returning `lookup_id`, `group_id`, `n_lookups` and `n_records`.

    Each record links its lookup ids to the smallest one (`owner`) rather than pairwise, so a
    widely shared placeholder id adds only one edge per row.
    """
    id_pairs = source.select("lookup_id", id_field).dropna()
    owners = id_pairs.groupBy(id_field).agg(
        F.min("lookup_id").alias("owner"), F.max("lookup_id").alias("highest")
    )
    shared_records = owners.filter(col("owner") < col("highest"))
    shared_pairs = lookup_join(
        id_pairs, shared_records, id_field, "inner", spread_by="lookup_id"
    )
    roots = connected_components(
        shared_pairs.select(col("lookup_id").alias("a"), col("owner").alias("b"))
    )
    members = (
        id_pairs.select("lookup_id", lit(0).alias("n_owned"))
        .union(owners.select("owner", lit(1)))
        .groupBy("lookup_id")
        .agg(F.sum("n_owned").alias("n_owned"))
        .join(roots.withColumnRenamed("node", "lookup_id"), "lookup_id", "left")
        .select("lookup_id", coalesce("root", "lookup_id").alias("group_id"), "n_owned")
    )
    members = materialize(members)
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("n_lookups"), F.sum("n_owned").alias("n_records")
    )
    members_with_stats = lookup_join(
        members, group_stats, "group_id", "inner", spread_by="lookup_id"
    )
    return members_with_stats.select("lookup_id", "group_id", "n_lookups", "n_records")
