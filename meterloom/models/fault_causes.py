"""Random forest classification of fault causes from meter readings.

An outage also affects neighbouring nodes, a broken meter reports bad values for days, and a transmission
fault causes a short gap or late-arriving readings. The features are designed to capture these patterns.
"""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from meterloom.functions import hour_sets
from meterloom.functions.clock import (
    day_of,
    hour_start,
    hours,
    hours_between,
    wall_time_literal,
)
from meterloom.functions.numbers import zero_if_null
from meterloom.operators.joins import join_lookup, union_tables
from meterloom.operators.lineage import checkpoint
from meterloom.plans.areas import node_areas
from meterloom.plans.operations import (
    compute_area_availability,
    compute_daily_service_status,
)
from meterloom.sources.feed import get_valid_readings

# Ticket times are approximate and the end may be missing, so fixed windows after the start are used as well.
_WINDOWS_AFTER_START = {"onset": (1, 3), "next_day": (18, 30)}
_UNKNOWN = -1.0


def _hour_state_conditions() -> dict[str, Column]:
    return {
        "reported": lit(True),
        "zero": col("kwh") == 0,
        "no_value": col("kwh").isNull(),
        "delayed": col("received_at") > col("ts") + hours(1),
        "live": col("kwh") != 0,
    }


def _compute_node_features(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the fraction of the node's hours in each state, per ticket and time span.

    Counts are differences of running totals at a span's endpoints, so the cost is independent of its length.
    """
    states = _hour_state_conditions()
    node_days = (
        get_valid_readings(readings)
        .groupBy("node", day_of("ts").alias("day"))
        .agg(
            *(
                hour_sets.collect_hours("ts", condition).alias(state)
                for state, condition in states.items()
            )
        )
    )
    start = col("started_at")
    spans = {
        name: (start + hours(first), start + hours(last))
        for name, (first, last) in _WINDOWS_AFTER_START.items()
    }
    spans["during"] = (start, coalesce("ended_at", start + hours(6)))
    structs = (
        struct(lit(name).alias("span"), a.alias("start"), b.alias("end"))
        for name, (a, b) in spans.items()
    )
    endpoint_structs = (
        struct(
            lit(sign).alias("sign"), day_of(endpoint).alias("day"), hour.alias("hour")
        )
        for sign, endpoint, hour in (
            (-1, "start", F.hour("start")),
            (1, "end", F.hour("end") + 1),
        )
    )
    endpoints = tickets.select("ticket_id", "node", inline(array(*structs)))
    endpoints = endpoints.select(
        "ticket_id", "node", "span", inline(array(*endpoint_structs))
    )
    is_endpoint = col("sign").isNotNull()
    running_window = (
        Window.partitionBy("node")
        .orderBy("day", is_endpoint)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    day_has_readings = F.max(when(~is_endpoint, col("day"))).over(
        running_window
    ) == col("day")

    def count_hours_before(state: str) -> Column:
        rest_of_day = call_function(
            "shiftright",
            F.last(state, ignorenulls=True).over(running_window),
            col("hour"),
        )
        running_total = zero_if_null(F.sum(bit_count(state)).over(running_window))
        return running_total - zero_if_null(
            when(day_has_readings, bit_count(rest_of_day))
        )

    def count_hours(span: str, total_col: str) -> Column:
        return F.sum(when(col("span") == span, col("sign") * col(total_col)))

    totals = (
        union_tables(endpoints, node_days)
        .withColumns({state: count_hours_before(state) for state in states})
        .filter(is_endpoint)
        .withColumn("elapsed", unix_date("day").cast("bigint") * 24 + col("hour"))
    )
    shares = array(
        *(
            count_hours(span, state) / count_hours(span, "elapsed")
            for span in spans
            for state in states
        )
    )
    return totals.groupBy("ticket_id").agg(shares.alias("node_trace"))


def _compute_area_features(
    tickets: DataFrame, readings: DataFrame, buses: DataFrame
) -> DataFrame:
    """Compute the count, share and increase of down nodes just after the start, for each ticket with an area."""
    is_after_start = col("offset") > 0
    down_after = avg(when(is_after_start, col("down")))
    return (
        join_lookup(tickets, node_areas(buses), "node", spread_by="ticket_id")
        .withColumn("offset", explode(lit([-3, 1, 2])))
        .withColumn("hour", hour_start("started_at") + hours("offset"))
        .join(
            compute_area_availability(compute_daily_service_status(readings, buses)),
            ["area", "hour"],
        )
        .groupBy("ticket_id")
        .agg(
            down_after.alias("nodes_down"),
            avg(when(is_after_start, col("down") / col("in_service"))).alias(
                "share_down"
            ),
            (
                down_after - zero_if_null(F.max(when(~is_after_start, col("down"))))
            ).alias("newly_down"),
        )
    )


def build_ticket_features(
    fault_tickets: DataFrame, readings: DataFrame, buses: DataFrame
) -> DataFrame:
    """Build ``features`` for each ticket with a node and a start time, without using its note or cause."""
    valid_end = when(col("ended_at") >= col("started_at"), col("ended_at"))
    tickets = (
        fault_tickets.dropna(subset=["node", "started_at"])
        .select("ticket_id", "node", "started_at", valid_end.alias("ended_at"), "cause")
        .distinct()
    )
    scalar_features = (
        hours_between("started_at", "ended_at"),
        "nodes_down",
        "share_down",
        "newly_down",
    )
    features = concat(
        "node_trace",
        array(*(coalesce(feature, lit(_UNKNOWN)) for feature in scalar_features)),
    )
    return (
        tickets.join(_compute_node_features(tickets, readings), "ticket_id")
        .join(_compute_area_features(tickets, readings, buses), "ticket_id", "left")
        .select(
            "ticket_id",
            "started_at",
            "cause",
            array_to_vector(features).alias("features"),
        )
    )


def classify_tickets(tickets: DataFrame, train_before: date | str) -> DataFrame:
    """Train on labelled tickets that started before ``train_before`` and predict the cause of all others."""
    # Bootstrap sampling depends on partitioning and row order, so fix both to make the model reproducible.
    num_partitions = tickets.sparkSession.sparkContext.defaultParallelism
    tickets = checkpoint(
        tickets.repartition(num_partitions, "ticket_id").sortWithinPartitions(
            "ticket_id"
        )
    )
    is_training = col("cause").isNotNull() & (
        col("started_at") < wall_time_literal(train_before)
    )
    training = tickets.filter(is_training)
    holdout = tickets.filter(~is_training)

    causes = sorted(cause for (cause,) in training.select("cause").distinct().collect())
    if len(causes) > 1:
        labelled = training.withColumn(
            "label", array_position(lit(causes), col("cause")) - 1
        )
        holdout = (
            RandomForestClassifier(numTrees=40, maxDepth=6, seed=1)
            .fit(labelled)
            .transform(holdout)
        )
        predicted = get(lit(causes), col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    elif causes:
        predicted = lit(causes[0])
        confidence = lit(1.0)
    else:
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")
    return holdout.select(
        "ticket_id",
        "cause",
        predicted.alias("predicted_cause"),
        confidence.alias("confidence"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled holdout tickets and the prediction accuracy on them."""
    correct = count_if(col("cause") == col("predicted_cause"))
    return predictions.agg(
        count("cause").alias("tickets"),
        try_divide(correct, count("cause")).alias("accuracy"),
    )
