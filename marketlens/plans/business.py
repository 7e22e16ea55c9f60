"""Jobs that compute individual business metrics and full reports from the master table."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics import categories, delivery, geography, kpis, sellers
from marketlens.analytics.master import PART_DEPENDENCIES, filter_delivered
from marketlens.operators.sampling import SEED
from marketlens.plans.inputs import load_master, load_orders, resolve_output_folder
from marketlens.sources.storage import materialize, publish_all
from marketlens.sources.tables import read_table

_KPI_COLUMNS = (
    *(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_unique_id",
        "customer_state",
    ),
    *(
        "total_price",
        "payment_type",
        "payment_installments",
        "review_score",
        "product_category_name",
    ),
    *("delivery_time_days", "delivery_delta_days", "is_late", "same_state"),
)
_INSIGHT_COLUMNS = tuple(
    dict.fromkeys(
        (*_KPI_COLUMNS, *kpis.CORRELATION_COLUMNS, "seller_id", "product_category")
    )
)


def business_kpi_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the overall KPIs and publish them with seven breakdowns, joining the raw tables only once."""
    master_df = load_master(
        spark, data_dir, "customers", "payments", "products", "sellers"
    )
    delivered_df = materialize(filter_delivered(master_df).selectExpr(*_KPI_COLUMNS))
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "business_kpi_report"),
        overall_kpis=lambda: kpis.overall_kpis(delivered_df),
        monthly_kpis=lambda: kpis.monthly_kpis(delivered_df),
        delivery_by_score=lambda: delivery.delivery_by_score(delivered_df),
        top_states_by_orders=lambda: geography.top_states(delivered_df),
        top_categories_by_revenue=lambda: categories.top_source_categories(
            delivered_df
        ),
        lateness_buckets=lambda: delivery.lateness_buckets(delivered_df),
        payment_method_kpis=lambda: kpis.payment_method_kpis(delivered_df),
        same_vs_cross_state=lambda: geography.same_vs_cross_state(delivered_df),
    )
    return published["overall_kpis"]


def business_insights_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the headline KPIs of the exploratory analysis and publish the source table for each chart."""
    master_df = materialize(
        load_master(spark, data_dir, *PART_DEPENDENCIES).selectExpr(*_INSIGHT_COLUMNS)
    )
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "business_insights_report"),
        delivery_box_stats=lambda: delivery.box_plot_stats(master_df),
        order_metric_correlations=lambda: kpis.correlations(master_df),
        distance_review_sample=lambda: geography.distance_sample(master_df),
        worst_seller_share=lambda: sellers.worst_seller_share(master_df),
        category_stats=lambda: categories.category_stats(master_df),
        headline_figures=lambda: kpis.headline_kpis(master_df),
        monthly_trend_filled=lambda: kpis.monthly_trend(master_df),
        purchase_time_patterns=lambda: kpis.purchase_time_patterns(master_df),
        review_score_shares=lambda: kpis.value_distribution(master_df, "review_score"),
        payment_type_shares=lambda: kpis.value_distribution(master_df, "payment_type"),
        delivery_by_score=lambda: delivery.delivery_by_score(master_df),
        busiest_states=lambda: geography.top_states(master_df, count=15),
        same_state_advantage=lambda: geography.same_state_advantage(master_df),
        seller_performance=lambda: sellers.seller_performance(master_df),
        worst_rated_categories=lambda: categories.lowest_rated_categories(master_df),
        payment_method_kpis=lambda: kpis.payment_method_kpis(master_df),
        installments_vs_review=lambda: kpis.review_by_installments(master_df),
    )
    return published["headline_figures"]


def service_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk service's summary statistics, also used as the dashboard's KPI row."""
    return kpis.service_summary(load_master(spark, data_dir, "items"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered order count, revenue, order value and review score by purchase month."""
    return kpis.monthly_kpis(load_master(spark, data_dir, "items")).orderBy("month")


def monthly_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series of delivered orders and revenue."""
    return kpis.monthly_trend(load_master(spark, data_dir, "items"))


def purchase_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders by hour of day and by day of week."""
    return kpis.purchase_time_patterns(load_master(spark, data_dir))


def review_score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores for delivered orders."""
    return kpis.value_distribution(load_master(spark, data_dir), "review_score")


def payment_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of payment types for delivered orders."""
    return kpis.value_distribution(
        load_master(spark, data_dir, "payments"), "payment_type"
    )


def payment_method_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order volume, order value, review score and installments by payment method."""
    payment_kpis_df = kpis.payment_method_kpis(
        load_master(spark, data_dir, "items", "payments")
    )
    return payment_kpis_df.orderBy("orders", ascending=False)


def installments_vs_review(
    spark: SparkSession, data_dir: str, min_orders: int = 50
) -> DataFrame:
    """Return the mean review score for each installment count that meets the `min_orders` threshold."""
    return kpis.review_by_installments(
        load_master(spark, data_dir, "payments"), min_orders
    )


def order_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among review score and delivery, price, payment, distance and product metrics."""
    return kpis.correlations(
        load_master(spark, data_dir, "payments", "products", "geo")
    )


def delivery_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time, delay and late delivery rate by review score."""
    return delivery.delivery_by_score(load_master(spark, data_dir)).orderBy(
        "review_score"
    )


def delivery_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for delivery time and delay by review score."""
    return delivery.box_plot_stats(load_master(spark, data_dir))


def lateness_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay bucket, ordered from early to late."""
    return delivery.lateness_buckets(load_master(spark, data_dir)).orderBy(
        "bucket_order"
    )


def late_delivery_alerts(
    spark: SparkSession, data_dir: str, grace_days: int = 5
) -> DataFrame:
    """Return orders delayed beyond `grace_days`, flagging whether support could reach the customer before a review."""
    reviews_df = read_table(spark, data_dir, "order_reviews")
    return delivery.late_alerts(load_orders(spark, data_dir), reviews_df, grace_days)


def top_states_by_orders(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top customer states by delivered order count."""
    return geography.top_states(
        load_master(spark, data_dir, "customers", "items"), count
    )


def state_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, revenue, satisfaction, delivery time and map coordinates per customer state."""
    return geography.state_map(load_master(spark, data_dir, "customers", "items"))


def same_vs_cross_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-state and cross-state deliveries for reviewed orders."""
    return geography.same_vs_cross_state(
        load_master(spark, data_dir, "customers", "sellers")
    )


def same_state_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain in delivery speed and satisfaction for same-state shipping, over all delivered orders."""
    return geography.same_state_advantage(
        load_master(spark, data_dir, "customers", "sellers")
    )


def fulfilment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery times on the highest-volume cross-state routes with local delivery, for warehouse planning."""
    return geography.fulfilment_routes(
        load_master(spark, data_dir, "customers", "sellers")
    )


def distance_review_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of distance and jittered review score for a scatter plot."""
    return geography.distance_sample(load_master(spark, data_dir, "geo"), size, seed)


def top_categories_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top untranslated categories by revenue from delivered orders."""
    return categories.top_source_categories(
        load_master(spark, data_dir, "products"), count
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order volume, revenue, review score and order value by English category name."""
    return categories.category_stats(load_master(spark, data_dir, "translation"))


def worst_rated_categories(
    spark: SparkSession, data_dir: str, count: int = 10, min_orders: int = 50
) -> DataFrame:
    """Return the lowest-rated categories whose review count meets the `min_orders` threshold."""
    return categories.lowest_rated_categories(
        load_master(spark, data_dir, "translation"), count, min_orders
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review and delivery time metrics per seller for the seller quality programme."""
    return sellers.seller_performance(load_master(spark, data_dir, "items"))


def worst_seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst seller decile's share of negative reviews, for all sellers and for active sellers."""
    return sellers.worst_seller_share(load_master(spark, data_dir, "items"))


def seller_leaderboard(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = sellers.ACTIVE_SELLER_MIN_ORDERS,
) -> DataFrame:
    """Return the top and bottom ten sellers for each sort key."""
    return sellers.leaderboard(load_master(spark, data_dir, "items"), min_orders)
