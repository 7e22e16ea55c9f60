"""Customer geography and the impact of seller distance on delivery time and review scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc

from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.functions.expressions import aggregate, derive, project
from marketlens.functions.measures import (
    IS_NEGATIVE,
    ROUNDED_REVENUE,
    ROUNDED_AVG_REVIEW,
    mean_days,
    percent,
)
from marketlens.operators.ordering import top_n
from marketlens.operators.sampling import (
    SEED,
    count_copies,
    random_sample,
    standard_normal,
    with_random_draws,
)
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

# (latitude, longitude) of each Brazilian state's capital, used to plot the state on the map.
STATE_COORDINATES = {
    "SP": (-23.55, -46.63),
    "RJ": (-22.91, -43.17),
    "MG": (-19.92, -43.94),
    "RS": (-30.03, -51.23),
    "PR": (-25.43, -49.27),
    "SC": (-27.59, -48.55),
    "BA": (-12.97, -38.51),
    "DF": (-15.79, -47.88),
    "ES": (-20.32, -40.34),
    "GO": (-16.69, -49.25),
    "PE": (-8.05, -34.87),
    "CE": (-3.72, -38.53),
    "PA": (-1.46, -48.50),
    "MT": (-15.60, -56.10),
    "MA": (-2.53, -44.28),
    "MS": (-20.44, -54.65),
    "PB": (-7.12, -34.86),
    "RN": (-5.79, -35.21),
    "AL": (-9.67, -35.74),
    "PI": (-5.09, -42.80),
    "SE": (-10.91, -37.07),
    "RO": (-8.76, -63.90),
    "TO": (-10.18, -48.33),
    "AM": (-3.12, -60.02),
    "AC": (-9.97, -67.81),
    "AP": (0.03, -51.07),
    "RR": (2.82, -60.67),
}

_JITTER_STDDEV = 0.1


def top_states(master: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customer states by delivered order count; unknown states are grouped under null."""
    states = aggregate(
        filter_delivered(master),
        "customer_state",
        orders="count(*)",
        revenue=ROUNDED_REVENUE,
        avg_review=ROUNDED_AVG_REVIEW,
    )
    return top_n(
        states, [desc("orders"), asc_nulls_last("customer_state")], count, "state_rank"
    )


def state_map(master: DataFrame) -> DataFrame:
    """Return metrics and map coordinates per customer state; missing coordinates default to (0, 0)."""
    states = aggregate(
        filter_reviewed(master).filter("customer_state IS NOT NULL"),
        "customer_state",
        orders="count(*)",
        revenue=ROUNDED_REVENUE,
        avg_review=ROUNDED_AVG_REVIEW,
        negative_pct=f"round({percent(IS_NEGATIVE)}, 2)",
        avg_delivery=f"round({mean_days('delivery_time_days')}, 2)",
    )
    coordinates = create_small_table(
        master.sparkSession,
        [(state, *lat_lng) for state, lat_lng in STATE_COORDINATES.items()],
        "customer_state string, lat double, lng double",
    )
    return states.join(broadcast(coordinates), "customer_state", "left").fillna(
        0.0, ["lat", "lng"]
    )


def same_vs_cross_state(master: DataFrame) -> DataFrame:
    """Compare same-state and cross-state reviewed deliveries; unknown states count as cross-state."""
    return aggregate(
        filter_reviewed(master),
        "if(same_state = 1, 'Same State', 'Cross State') AS delivery_type",
        orders="count(*)",
        avg_delivery_days=f"round({mean_days('delivery_time_days')}, 1)",
        avg_review=ROUNDED_AVG_REVIEW,
        pct_negative=f"round({percent(IS_NEGATIVE)}, 1)",
    )


def same_state_advantage(master: DataFrame) -> DataFrame:
    """Compute same-state and cross-state metrics and their differences over all delivered rows."""

    def build_metric_exprs(condition: str) -> dict[str, str]:
        return {
            "orders": f"double(count_if({condition}))",
            "avg_delivery_days": mean_days(
                f"if({condition}, delivery_time_days, NULL)"
            ),
            "avg_review": f"avg(review_score) FILTER (WHERE {condition})",
            "negative_pct": percent(IS_NEGATIVE, condition),
        }

    same = build_metric_exprs("same_state = 1")
    cross = build_metric_exprs("same_state = 0")
    metric_structs = ", ".join(
        f"named_struct('metric', '{name}', 'same_value', {same[name]}, 'cross_value', {cross[name]})"
        for name in same
    )
    comparison = aggregate(
        filter_delivered(master), lines=f"array({metric_structs})"
    ).selectExpr("inline(lines)")
    return derive(comparison, difference="same_value - cross_value")


def fulfilment_routes(master: DataFrame) -> DataFrame:
    """Aggregate reviewed deliveries by seller and customer state, compared with delivery within the customer's state."""
    routes = aggregate(
        filter_reviewed(master).filter(
            "seller_state IS NOT NULL AND customer_state IS NOT NULL"
        ),
        "seller_state",
        "customer_state",
        orders="count(*)",
        negative_pct=percent(IS_NEGATIVE),
        avg_delivery_days=mean_days("delivery_time_days"),
    )
    local_days = "max(if(seller_state = customer_state, avg_delivery_days, NULL)) OVER (PARTITION BY customer_state)"
    return project(
        derive(routes, local_delivery_days=local_days),
        *("seller_state", "customer_state"),
        "row_number() OVER (ORDER BY orders DESC, seller_state, customer_state) AS route_rank",
        *("orders", "negative_pct", "avg_delivery_days", "local_delivery_days"),
        extra_days="avg_delivery_days - local_delivery_days",
    )


def distance_sample(master: DataFrame, size: int = 5000, seed: int = SEED) -> DataFrame:
    """Return a deterministic sample of distances and review scores, with scores jittered to reduce overplotting."""
    columns = ("order_id", "seller_customer_distance_km", "review_score")
    distances = materialize(
        count_copies(filter_reviewed(master).select(*columns))
    ).dropna()
    randomized = with_random_draws(distances, ["order_id", "review_score"], seed)
    return project(
        random_sample(randomized, size),
        *columns,
        jittered_score=f"review_score + {_JITTER_STDDEV}D * {standard_normal(seed, 'draw')}",
    )
