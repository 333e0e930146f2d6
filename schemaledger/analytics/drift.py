"""Detect schema and code drift between copies of an object in different databases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    regexp_replace,
    replace,
    split,
    struct,
    trim,
    udf,
    when,
)

from schemaledger.distributed import in_task
from schemaledger.distributed.joins import (
    grid_join,
    lookup_join,
    disable_broadcast,
    bloom_prefilter,
)
from schemaledger.distributed.ordered import (
    count_preceding,
    deduplicate_by_key,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.formats import CRLF, LF, digest, normalize_whitespace
from schemaledger.functions.names import fold
from schemaledger.model import FLEET_OBJECT_KEY, OBJECT_ID, OBJECT_KEY, TABLE
from schemaledger.operators import catalog, scripts
from schemaledger.operators.events import get_traced_databases
from schemaledger.sources.fleet import Fleet

ABSENT = "absent"
# Minimum number of copies of a table needed for a meaningful majority vote.
MIN_COPIES = 3


def filter_comparable_tables(copies: DataFrame) -> DataFrame:
    """Keep tables whose name has at least `MIN_COPIES` copies, and add the count as `total_copies`."""
    totals = copies.groupBy("name_key").agg(count("*").alias("total_copies"))
    return lookup_join(
        copies, totals.filter(col("total_copies") >= MIN_COPIES), ["name_key"], "inner"
    )


def compute_consensus_forms(parts: DataFrame) -> DataFrame:
    """Return the most common `form` for each table name and `part_key`, which may be `ABSENT`.

    `parts` has one row with a `form` per `part_key` of each table from `filter_comparable_tables`.
    Ties go to the form that sorts first. Copies missing a part are counted by subtraction rather
    than enumerated.
    """

    def build_sort_key(votes: Column, form: Column) -> Column:
        return struct((-votes).alias("rank"), form.alias("form"))

    group_cols = ["name_key", "part_key", "total_copies"]
    votes = (
        parts.groupBy(*group_cols, "form")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("present_copies"),
            F.min(build_sort_key(col("count"), col("form"))).alias("leader"),
        )
    )
    absent_sort_key = build_sort_key(
        col("total_copies") - col("present_copies"), lit(ABSENT)
    )
    consensus = least("leader", absent_sort_key)
    return votes.select(
        *group_cols,
        consensus["form"].alias("expected_form"),
        (-consensus["rank"]).alias("expected_copies"),
        "present_copies",
    )


def find_deviations(
    copies: DataFrame, parts: DataFrame, consensus: DataFrame
) -> DataFrame:
    """Find the parts of each copy whose `form` differs from the consensus, including missing parts."""
    joined = lookup_join(
        parts.drop("total_copies"), consensus, ["name_key", "part_key"], "inner"
    )
    mismatched = joined.filter("form != expected_form")
    # An expected part exists in at least half of the copies, so the join below produces at most
    # twice as many rows as those parts have.
    partially_missing = consensus.filter(col("expected_form") != ABSENT).filter(
        "present_copies < total_copies"
    )
    missing = (
        lookup_join(copies, partially_missing, ["name_key"], "inner")
        .join(disable_broadcast(parts), ["db_id", "name_key", "part_key"], "left_anti")
        .withColumn("form", lit(ABSENT))
    )
    columns = ["db_id", "name_key", "part_key", "form"]
    columns += ["expected_form", "expected_copies", "total_copies"]
    return mismatched.select(*columns).union(missing.select(*columns))


def column_drift(fleet: Fleet) -> DataFrame:
    """Find columns that differ from the consensus among tables with the same name."""
    copies = materialize(
        catalog.get_baseline_objects(fleet, TABLE).select(*OBJECT_ID, "name_key")
    )
    column_definition = concat(
        "type_text", when(col("is_nullable"), " null").otherwise(" not null")
    )
    parts = materialize(
        scripts.build_column_definitions(fleet)
        .join(filter_comparable_tables(copies), OBJECT_ID)
        .groupBy(
            *OBJECT_ID,
            "name_key",
            "total_copies",
            fold("column_name").alias("part_key"),
        )
        .agg(min_by(column_definition, "column_no").alias("form"))
    )
    deviations = find_deviations(
        copies, parts, materialize(compute_consensus_forms(parts))
    )
    return deviations.withColumnsRenamed(
        {"part_key": "column_key", "form": "actual_form"}
    )


def rank_module_variants(fleet: Fleet) -> DataFrame:
    """Return each copy of a module with multiple variants, with its variant's rank and copy count.

    Definitions that differ only in whitespace count as one variant. `base_db_id` and
    `base_object_id` identify the first copy of the most common variant.
    """
    definition_hashes = catalog.get_readable_modules(fleet).select(
        *OBJECT_ID, digest(normalize_whitespace("definition")).alias("variant")
    )
    modules = catalog.get_baseline_objects(fleet).filter(col("object_type") != TABLE)
    copies = materialize(
        modules.join(definition_hashes, OBJECT_ID).select(
            *OBJECT_KEY, "object_id", "variant"
        )
    )
    variants = copies.groupBy(*FLEET_OBJECT_KEY, "variant").agg(
        count("*").alias("variant_copies"),
        (-count("*")).alias("rarity"),
        F.min(struct(*OBJECT_ID)).alias("first_copy"),
    )
    order_cols = ["rarity", "first_copy"]
    module_stats = variants.groupBy(*FLEET_OBJECT_KEY).agg(
        F.sum("variant_copies").alias("total_copies"),
        F.min(struct(*order_cols)).getField("first_copy").alias("base"),
    )
    divergent = lookup_join(variants, module_stats, FLEET_OBJECT_KEY, "inner").filter(
        "variant_copies < total_copies"
    )
    ranked = with_running_columns(
        materialize(divergent), FLEET_OBJECT_KEY, order_cols, commoner=count_preceding()
    )
    return lookup_join(
        copies, ranked, [*FLEET_OBJECT_KEY, "variant"], "inner"
    ).selectExpr(
        *OBJECT_KEY,
        "object_id",
        "commoner + 1 AS variant_no",
        "variant_copies",
        "total_copies",
        "base.db_id AS base_db_id",
        "base.object_id AS base_object_id",
    )


def module_drift(fleet: Fleet) -> DataFrame:
    """Report which variant of a same-named procedure, view or function each database runs."""
    columns = [*OBJECT_KEY, "variant_no", "variant_copies", "total_copies"]
    return rank_module_variants(fleet).select(*columns)


def diff_module_lines(fleet: Fleet) -> DataFrame:
    """Count lines kept, added and removed in each drifted module relative to the most common variant."""
    # Splitting on a newline and its surrounding whitespace trims each line and skips blank lines.
    normalized_text = trim(regexp_replace("definition", r"[ \t\r]+", " "))
    lines = array_remove(split(normalized_text, r" ?\n[ \n]*"), "")

    drifted = materialize(rank_module_variants(fleet).filter("variant_no > 1"))
    base_keys = ["base_db_id", "base_object_id"]
    base_modules = (
        fleet.modules.withColumnsRenamed(dict(zip(OBJECT_ID, base_keys)))
        .join(drifted.select(*base_keys).distinct(), base_keys)
        .select(*base_keys, lines.alias("base_lines"))
    )
    drifted_lines = materialize(
        drifted.join(fleet.modules, OBJECT_ID).select(
            *OBJECT_KEY,
            *base_keys,
            lines.alias("lines"),
            digest("definition").alias("text_id"),
        )
    )
    # Most copies of a variant have identical text, so deduplicate to diff each (base, text) pair once.
    pair_keys = [*base_keys, "text_id"]
    lcs_length_udf = udf(in_task.common_subsequence_length, "long", useArrow=True)
    diff_stats = (
        lookup_join(
            deduplicate_by_key(drifted_lines.select(*pair_keys, "lines"), *pair_keys),
            base_modules,
            base_keys,
            "inner",
        )
        .withColumn("lines_kept", lcs_length_udf("base_lines", "lines"))
        .selectExpr(
            *pair_keys,
            "lines_kept",
            "size(lines) - lines_kept AS lines_added",
            "size(base_lines) - lines_kept AS lines_removed",
        )
    )
    return lookup_join(
        drifted_lines.drop("lines"), diff_stats, pair_keys, "inner"
    ).drop("base_object_id", "text_id")


def compare_databases(fleet: Fleet) -> DataFrame:
    """Find added, missing and changed objects relative to the same-named database with the lowest ID."""
    databases = get_traced_databases(fleet.databases).withColumn(
        "db_key", fold("db_name")
    )
    name_groups = databases.groupBy("db_key").agg(
        F.min("db_id").alias("base_db_id"), count("*").alias("members")
    )
    comparable_dbs = materialize(
        lookup_join(databases, name_groups.filter("members > 1"), ["db_key"], "inner")
    )
    base_db_lookup = comparable_dbs.select("db_id", "base_db_id")
    filtered_fleet = Fleet(
        lambda name: bloom_prefilter(
            fleet.table(name), ["db_id"], comparable_dbs.select("db_id")
        )
    )

    normalized_body = replace(nullif("body", lit("")), lit(CRLF), lit(LF))
    script_hashes = (
        scripts.script_bodies(filtered_fleet)
        .withColumn("text", digest(normalized_body))
        .drop("body")
    )
    # A table's script starts with its name in the original case, so a case change counts as a difference.
    table_name = when(col("is_table"), col("object_name")).alias("spelling")
    objects = materialize(
        lookup_join(
            catalog.get_baseline_objects(filtered_fleet),
            base_db_lookup,
            ["db_id"],
            "inner",
        )
        .withColumn("is_table", col("object_type") == TABLE)
        .join(script_hashes, [*OBJECT_ID, "is_table"], "left")
        .select(*OBJECT_KEY, "base_db_id", struct(table_name, "text").alias("text"))
    )

    is_base = col("db_id") == col("base_db_id")
    base_objects = objects.filter(is_base).selectExpr(
        "base_db_id", *FLEET_OBJECT_KEY, "text AS base_text"
    )
    expected = grid_join(base_db_lookup.filter(~is_base), base_objects, ["base_db_id"])
    difference = (
        when(isnull("base_text"), "added")
        .when(isnull("text"), "missing")
        .when(col("text") != col("base_text"), "changed")
    )
    return (
        objects.filter(~is_base)
        .join(expected, [*OBJECT_KEY, "base_db_id"], "full")
        .select(*OBJECT_KEY, "base_db_id", difference.alias("difference"))
        .dropna(subset="difference")
    )
