"""Ingest catalogue edits with the same outcomes as sequential processing.

Edits depend on each other: a product's shop must exist, an owner can have only one shop, and a shop
can be deleted only when it has no products. These dependencies can connect all edits in a feed, so
no key partitions them into independent groups. Instead, statuses are resolved by fixed-point
iteration: assume every edit applies, then validate all edits in parallel against the state produced
by the preceding ones, and repeat until no status changes. An edit depends only on earlier edits, so
each iteration resolves at least one more step in every chain of rejections, and the result
converges to that of sequential processing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cratehouse.functions.logic import any_of
from cratehouse.operators.joins import (
    flag_key_exists,
    prepare_skew_join,
    prune_to_batch_keys,
)
from cratehouse.operators.ranking import Scan, first_per_group
from cratehouse.operators.sets import union_all, union_with_label
from cratehouse.plans.intake.catalog_edits import (
    APPLIED_STATUSES,
    ENTITIES,
    OUTCOME_TABLE,
    text_length_violations,
    write_edits,
)
from cratehouse.plans.intake.deliveries import filter_unprocessed, check_foreign_keys
from cratehouse.session import run_in_parallel, job, materialize, materialize_all
from cratehouse.sources import rules
from cratehouse.sources.schemas import SOURCE_TABLES
from cratehouse.sources.store import Draft, Tables, open_tables, open_working_copy

ROW_KEY = ["entity", "own_id"]
# Foreign keys through which one row can block an edit to another row.
PARENT_KEYS = {"shop": "usr_id", "product": "shop_id"}
# Columns tracked with a running count per value, used to check constraints.
OPEN_SHOPS = "shop.shop_id"
OWNERS = "shop.usr_id"
STOCKED_SHOPS = "product.shop_id"


def replay_edits(draft: Draft, feed: DataFrame) -> None:
    """Record the outcome of each new edit in a feed and apply the accepted edits to a draft."""
    edits = materialize(filter_unprocessed(feed, draft[OUTCOME_TABLE], "edit_id"))
    unsupported = edits.filter(~col("entity").isin(*ENTITIES))
    supported = materialize_all(
        *(_validate_edits(edits, entity, draft) for entity in ENTITIES)
    )
    validated = union_all(
        [*supported, unsupported.withColumn("refusal", lit("missing_value"))]
    )
    statuses = _resolve_statuses(validated.filter(isnull("refusal")), draft)
    status = coalesce("refusal", "status")
    outcomes = materialize(
        validated.join(statuses, "edit_id", "left").withColumn("status", status)
    )

    is_applied = col("status").isin(*APPLIED_STATUSES)
    latest = materialize(
        first_per_group(outcomes.filter(is_applied), ROW_KEY, [desc("edit_id")])
    )
    by_entity = {entity: latest.filter(col("entity") == entity) for entity in ENTITIES}
    run_in_parallel(
        draft.spark, (partial(write_edits, draft, *item) for item in by_entity.items())
    )
    rejected = outcomes.filter(~is_applied)
    draft.append_all(catalog_edit_outcome=outcomes, catalog_edit_quarantine=rejected)


def _parent_id(entity: str) -> Column:
    return (
        col(PARENT_KEYS[entity]) if entity in PARENT_KEYS else lit(None).cast("bigint")
    )


def _validate_edits(feed: DataFrame, entity: str, tables: Tables) -> DataFrame:
    """Validate one entity's edits using the checks that do not depend on other edits in the feed.

    Adds ``refusal`` (the rejection reason, if any) and ``pinned`` (whether an order line or a
    campaign product references the row and so prevents its deletion).
    """
    (key,) = SOURCE_TABLES[entity].key
    edits = feed.filter(col("entity") == entity)
    edits = edits.withColumns({"own_id": col(key), "link": _parent_id(entity)})
    applied = tables[OUTCOME_TABLE].filter(
        (col("entity") == entity) & col("status").isin(*APPLIED_STATUSES)
    )
    history = prune_to_batch_keys(applied, edits, "own_id", "edit_id")
    latest = history.groupBy("own_id").agg(F.max("edit_id").alias("last_applied"))
    validated = check_foreign_keys(edits, entity, tables, skip="shop_id")
    validated = validated.join(prepare_skew_join(latest), "own_id", "left")

    if child_tables := [
        name for name in ("ord_dtl", "cmp_prd") if key in rules.FOREIGN_KEYS[name]
    ]:
        referenced = union_all(
            prune_to_batch_keys(tables[name], edits.filter("is_deleted"), key)
            for name in child_tables
        )
        validated = flag_key_exists(
            validated, prepare_skew_join(referenced.distinct()), key, "pinned"
        )
    else:
        validated = validated.withColumn("pinned", lit(False))

    missing_required = any_of(
        rules.is_missing("catalog_edit", name)
        for name in rules.REQUIRED_EDIT_COLUMNS[entity]
    )
    rejection_reason = (
        when(isnull("own_id"), "missing_value")
        .when(col("edit_id") < col("last_applied"), "stale")
        .when(col("is_deleted"), None)
        .when(missing_required, "missing_value")
        .when(any_of(text_length_violations(entity).values()), "too_large")
        .when(isnotnull("unknown_id"), "unknown_parent")
    )
    return validated.select(*edits.columns, "pinned", rejection_reason.alias("refusal"))


def _resolve_statuses(edits: DataFrame, tables: Tables) -> DataFrame:
    """Resolve the ``status`` of each validated edit by fixed-point iteration."""
    edits = edits.select("edit_id", *ROW_KEY, "is_deleted", "link", "pinned")
    states, counts = materialize_all(
        _stored_states(edits, tables), _stored_constraint_counts(edits, tables)
    )
    candidates = edits.withColumn("applies", lit(True))
    while True:
        with_state = _with_constraint_count(
            _with_previous_state(candidates, states), counts
        )
        evaluated = materialize(
            with_state.withColumn("obstacle", _constraint_violation())
        )
        if evaluated.filter(col("applies") != isnull("obstacle")).isEmpty():
            break
        candidates = evaluated.select(
            *edits.columns, isnull("obstacle").alias("applies")
        )

    is_deleted = col("is_deleted")
    existed = col("existed")
    action = when(is_deleted, "deleted").when(existed, "replaced").otherwise("added")
    status = when(is_deleted & ~existed, "not_found").otherwise(
        coalesce("obstacle", action)
    )
    return evaluated.select("edit_id", status.alias("status"))


def _row_state(edit_id: Column, exists: Column, parent_id: Column) -> Column:
    """Build a row's post-edit state struct. Stored rows have a null edit id, so they sort first."""
    fields = (
        edit_id.cast("bigint").alias("since"),
        exists.alias("exists"),
        parent_id.alias("link"),
    )
    return struct(*fields).alias("state")


def _stored_states(edits: DataFrame, tables: Tables) -> DataFrame:
    """Return the initial state of the stored rows targeted by the edits."""
    states = {}
    for entity in ENTITIES:
        (key,) = SOURCE_TABLES[entity].key
        state = _row_state(lit(None), lit(True), _parent_id(entity))
        stored = tables[entity].select(col(key).alias("own_id"), state)
        entity_edits = edits.filter(col("entity") == entity)
        states[entity] = prune_to_batch_keys(stored, entity_edits, "own_id", "state")
    return union_with_label("entity", states).join(
        edits.select(ROW_KEY).distinct(), ROW_KEY, "left_semi"
    )


def _constraint_lookup() -> tuple[Column, Column]:
    """Return the counter (``tally``) and key (``value``) used to check an edit's constraint."""
    is_shop = col("entity") == "shop"
    is_deleted = col("is_deleted")
    counter = (
        when(is_shop, when(is_deleted, STOCKED_SHOPS).otherwise(OWNERS))
        .when((col("entity") == "product") & ~is_deleted, OPEN_SHOPS)
        .otherwise("none")
    )
    value = coalesce(when(~is_deleted, col("link")), "own_id")
    return counter.alias("tally"), value.alias("value")


def _stored_constraint_counts(edits: DataFrame, tables: Tables) -> DataFrame:
    """Count stored rows for each value the edits look up, as the running count's first ``step``."""
    lookup_keys = edits.select(*_constraint_lookup()).distinct()
    counts = {}
    for counter in (OPEN_SHOPS, OWNERS, STOCKED_SHOPS):
        table, column = counter.split(".")
        values = tables[table].select(col(column).alias("value"))
        values = prune_to_batch_keys(
            values, lookup_keys.filter(col("tally") == counter), "value"
        )
        counts[counter] = values.groupBy("value").agg(count("*").alias("step"))
    return union_with_label("tally", counts).join(
        lookup_keys, ["tally", "value"], "left_semi"
    )


def _scan_before_edits(events: DataFrame, partition_cols: list[str]) -> Scan:
    """Build a scan that orders stored rows first and each ``edit`` before its own effects."""
    flagged = events.withColumn("is_effect", isnull("edit"))
    return Scan.over(flagged, ["edit_id", "is_effect"], by=partition_cols)


def _with_previous_state(edits: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Add the target row's state just before each edit: ``existed`` and parent id ``old_link``."""
    is_upsert = ~col("is_deleted")
    new_state = _row_state(col("edit_id"), is_upsert, when(is_upsert, col("link")))
    effects = edits.filter("applies").select(*ROW_KEY, "edit_id", new_state)
    lookups = edits.select(*ROW_KEY, "edit_id", struct("*").alias("edit"))
    scan = _scan_before_edits(
        union_all([lookups, effects, initial_states]), ROW_KEY
    ).maxima(before=col("state"))
    return (
        scan.result()
        .filter(isnotnull("edit"))
        .select(
            "edit.*",
            col("before.exists").eqNullSafe(True).alias("existed"),
            col("before.link").alias("old_link"),
        )
    )


def _with_constraint_count(edits: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Add each edit's counter (``tally``) and its running count before the edit (``holders``)."""

    def make_event(
        counter: Column, value: Column, delta: Column, edit: Column | None = None
    ) -> Column:
        fields = {
            "tally": counter,
            "value": value,
            "step": delta.cast("bigint"),
            "edit": lit(edit),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    entity = col("entity")
    applies = col("applies")
    parent_counter = when(entity == "shop", OWNERS).otherwise(STOCKED_SHOPS)
    row_delta = (~col("is_deleted")).cast("int") - col("existed").cast("int")
    events = array(
        make_event(*_constraint_lookup(), lit(0), struct(*edits.columns)),
        make_event(parent_counter, when(applies, col("old_link")), lit(-1)),
        make_event(
            parent_counter, when(applies & ~col("is_deleted"), col("link")), lit(1)
        ),
        make_event(
            lit(OPEN_SHOPS),
            when(applies & (entity == "shop"), col("own_id")),
            row_delta,
        ),
    )
    event_log = union_all(
        [
            edits.select("edit_id", inline(events)).filter(isnotnull("value")),
            initial_counts,
        ]
    )
    scan = _scan_before_edits(event_log, ["tally", "value"]).sums(holders=col("step"))
    return scan.result().filter(isnotnull("edit")).select("edit.*", "tally", "holders")


def _constraint_violation() -> Column:
    counter = col("tally")
    row_count = col("holders")
    self_count = col("old_link").eqNullSafe(col("link")).cast("int")
    return (
        when(col("is_deleted") & (col("pinned") | (row_count > 0)), "in_use")
        .when((counter == OPEN_SHOPS) & (row_count == 0), "unknown_parent")
        .when((counter == OWNERS) & (row_count > self_count), "owner_taken")
    )


@job
def catalog_checked_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest catalogue edits in ``edit_id`` order and record an outcome for each.

    Each edit is validated against the state produced by earlier edits, so one feed can empty a
    shop, delete it and give its owner another. An edit is ``added``, ``replaced`` or ``deleted``,
    or is quarantined as ``missing_value``, ``not_found``, ``in_use``, ``too_large``,
    ``unknown_parent`` or ``owner_taken``. It is ``stale`` if a newer edit to its row was already
    applied. Deletes never cascade, and the load is idempotent. Returns the outcome of every edit.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        replay_edits(draft, open_tables(spark, inbox or source)["catalog_edit"])
    return store[OUTCOME_TABLE]
