"""Object change history derived from DDL events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from schemaledger.distributed import graphs
from schemaledger.distributed.joins import lookup_join
from schemaledger.distributed.ordered import (
    count_preceding,
    following,
    previous,
    with_running_columns,
)
from schemaledger.distributed.scratch import materialize
from schemaledger.functions.names import fold, login_key
from schemaledger.functions.times import HOUR, timestamp_literal
from schemaledger.model import EVENT_ORDER, OBJECT_KEY


def object_versions(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per event, valid until the object's next event."""
    detail_columns = ["operation", "object_id", "login_name"]
    return with_running_columns(
        materialize(events.select(*OBJECT_KEY, *EVENT_ORDER, *detail_columns)),
        OBJECT_KEY,
        EVENT_ORDER,
        earlier=count_preceding(),
        valid_to=following("change_time"),
    ).selectExpr(
        "event_seq",
        *OBJECT_KEY,
        "earlier + 1 AS version_no",
        *detail_columns,
        "change_time AS valid_from",
        "valid_to",
        "valid_to IS NULL AND operation != 'DROP' AS is_current",
    )


def get_objects_as_of(
    events: DataFrame, baseline: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the objects that existed at `as_of`, with the evidence for each.

    Existence is inferred from the latest event at or before `as_of`, falling back to the first
    event after it. An object with no events is assumed to have always existed.
    """
    event = struct(*EVENT_ORDER, "operation")
    is_later = col("change_time") > timestamp_literal(as_of)
    nearest_events = events.groupBy(*OBJECT_KEY).agg(
        F.max(when(~is_later, event)).alias("earlier"),
        F.min(when(is_later, event)).alias("later"),
        count_if(is_later).alias("later_events"),
    )
    evidence = (
        when(isnotnull("earlier"), "earlier_event")
        .when(isnotnull("later"), "later_event")
        .otherwise("catalog")
    )
    return (
        nearest_events.join(
            baseline.select(*OBJECT_KEY, lit(True).alias("listed")), OBJECT_KEY, "full"
        )
        .filter(
            "coalesce(earlier.operation != 'DROP', later.operation != 'CREATE', true)"
        )
        .select(
            *OBJECT_KEY,
            evidence.alias("evidence"),
            col("earlier.change_time").alias("known_since"),
            zeroifnull("later_events").alias("later_events"),
            isnotnull("listed").alias("in_catalog"),
        )
    )


def conflicting_edits(events: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Return events that may have overwritten the previous change to the same object: the two
    logins are known and different, and the changes are at most `within` apart."""
    edits = events.select(
        "event_seq", *OBJECT_KEY, "change_time", "operation", login_key()
    )
    lag_columns = {
        f"previous_{name}": previous(name)
        for name in ("event_seq", "change_time", "login_key")
    }
    return (
        with_running_columns(materialize(edits), OBJECT_KEY, EVENT_ORDER, **lag_columns)
        .filter(
            "login_key != previous_login_key AND login_key != '' AND previous_login_key != ''"
        )
        .filter(col("change_time") - col("previous_change_time") <= within)
    )


def object_lineage(events: DataFrame) -> DataFrame:
    """Return one row per logical object, tracked across renames and rebuilds.

    A rename preserves the ID and a rebuild preserves the name, so events are grouped into connected
    components by shared IDs and names. Each name is a node, identified by its lowest `event_seq`.
    """
    group_keys = ["db_id", "object_type"]
    event = struct(*EVENT_ORDER, "name", "operation")
    name_id_pairs = materialize(
        events.withColumn("name", fold("bare_name"))
        .groupBy(*group_keys, "name", "object_id")
        .agg(
            F.min("event_seq").alias("first_seq"),
            count("*").alias("event_count"),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
        )
    )
    nodes = name_id_pairs.groupBy(*group_keys, "name").agg(
        F.min("first_seq").alias("node")
    )
    with_nodes = materialize(
        lookup_join(name_id_pairs, nodes, [*group_keys, "name"], "inner")
    )
    # Link all names of an object ID to one root node to avoid generating pairwise edges.
    roots = with_nodes.groupBy(*group_keys, "object_id").agg(
        F.min("node").alias("owner")
    )
    with_roots = lookup_join(with_nodes, roots, [*group_keys, "object_id"])
    edges = with_roots.filter("node != owner").selectExpr(
        "db_id", "node AS source", "owner AS target"
    )

    return (
        lookup_join(with_roots, graphs.connected_components(edges), ["db_id", "node"])
        .groupBy(coalesce("component", "node").alias("lineage_id"), *group_keys)
        .agg(
            F.sum("event_count").alias("event_count"),
            expr("count_if(first_seq = node)").alias("name_count"),
            expr("count_if(owner = node)").alias("id_count"),
            F.min("first").getField("name").alias("first_name"),
            F.max("last").getField("name").alias("last_name"),
            F.max("last").getField("operation").alias("last_operation"),
        )
    )
