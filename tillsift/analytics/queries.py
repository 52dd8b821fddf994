"""Analytics query entry points. Each reads from a folder of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.analytics import (
    attempts,
    baskets,
    chargebacks,
    customers,
    declines,
    fraud_graphs,
    fraud_scores,
    recovery,
    revenue,
    risk_features,
    sketches,
)
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.scratch import materialize, scratch_path
from tillsift.sources.tables import read_feeds, read_table


def lost_orders(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the year's orders that had a legitimate decline and were never paid."""
    return revenue.lost_orders(*read_feeds(spark, folder), year)


def declined_value_rollup(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Roll up the year's report by payment method, state, region and overall."""
    states = read_table(spark, folder, "estados")
    return revenue.declined_value_rollup(*read_feeds(spark, folder), states, year)


def top_declined_products(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return each state's top 10 products by value in the year's orders with a legitimate decline."""
    return revenue.top_declined_products(*read_feeds(spark, folder), year)


def monthly_paid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ordered, paid and lost value by state and month."""
    return revenue.monthly_paid_revenue(*read_feeds(spark, folder))


def declined_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's monthly share of orders with a legitimate decline year over year."""
    return revenue.declined_year_over_year(*read_feeds(spark, folder))


def payment_outcome_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate approval status and fraud verdict by month and payment method."""
    return declines.payment_outcome_matrix(read_table(spark, folder, "pagamentos"))


def decline_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a method's legitimate decline rate spiked above its trailing four-week baseline."""
    return declines.decline_spike_days(read_table(spark, folder, "pagamentos"))


def decline_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs of spike days into incidents and report the excess declines of each."""
    return declines.decline_incidents(read_table(spark, folder, "pagamentos"))


def decline_rate_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each method's legitimate decline rate with the best method's, by amount bucket."""
    return declines.decline_rate_by_amount(read_table(spark, folder, "pagamentos"))


def decline_recovery_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and how quickly orders are paid after a legitimate decline."""
    return recovery.decline_recovery_by_method(read_table(spark, folder, "pagamentos"))


def recovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative share of orders paid by each hour after a legitimate decline."""
    return recovery.recovery_curve(read_table(spark, folder, "pagamentos"))


def open_declines_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily backlog of orders awaiting approval after a legitimate decline."""
    return recovery.open_declines_by_day(read_table(spark, folder, "pagamentos"))


def payment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which each order was declined or approved."""
    return attempts.payment_status_history(read_table(spark, folder, "pagamentos"))


def retry_method_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize which payment methods customers retry with after a decline and how often they succeed."""
    return attempts.retry_method_transitions(read_table(spark, folder, "pagamentos"))


def processing_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of the order-to-payment delay by method and status."""
    return attempts.processing_delay_percentiles(*read_feeds(spark, folder))


def top_affected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by number of orders with a legitimate decline."""
    return customers.top_affected_customers(*read_feeds(spark, folder))


def customer_decline_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with legitimate declines on several consecutive orders."""
    return customers.customer_decline_streaks(*read_feeds(spark, folder))


def return_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often customers order again within 90 days, by payment outcome."""
    return customers.return_after_decline(*read_feeds(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention, split by whether the first order had a legitimate decline."""
    return customers.customer_cohort_retention(*read_feeds(spark, folder))


def reorders_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Find lost orders whose basket was reordered within 48 hours."""
    return customers.reorders_after_decline(*read_feeds(spark, folder))


def order_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time customer activity and payment history features for each order."""
    return risk_features.order_risk_features(*read_feeds(spark, folder))


def fraud_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate true and false positives at each fraud score threshold."""
    return fraud_scores.fraud_threshold_sweep(read_table(spark, folder, "pagamentos"))


def fraud_cutoff_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fraud score threshold that maximizes savings for each payment method."""
    return fraud_scores.fraud_cutoff_costs(read_table(spark, folder, "pagamentos"))


def fraud_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the fraud score's discrimination and predictive accuracy by payment method."""
    return fraud_scores.fraud_score_quality(read_table(spark, folder, "pagamentos"))


def fraud_score_drift(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR - 1
) -> DataFrame:
    """Measure monthly fraud score drift against a baseline year."""
    return fraud_scores.fraud_score_drift(read_table(spark, folder, "pagamentos"), year)


def fraud_ring_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected fraud rings: groups of customers connected by matching fraudulent orders."""
    return fraud_graphs.fraud_ring_components(*read_feeds(spark, folder))


def fraud_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate risk from customers with known fraud to customers with similar purchases."""
    return fraud_graphs.fraud_risk_propagation(*read_feeds(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent product itemsets and report their legitimate declines."""
    return baskets.frequent_product_sets(*read_feeds(spark, folder))


def approx_affected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers with a legitimate decline by state, year and overall."""
    path = scratch_path(spark, "sketches")
    sketches.store_customer_sketches(*read_feeds(spark, folder), path)
    return sketches.affected_customer_estimates(spark, path)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per state."""
    return sketches.approx_order_value_quantiles(read_table(spark, folder, "pedidos"))


def approx_frequent_declined_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate counts for the most frequent products in orders with a legitimate decline."""
    return sketches.approx_frequent_declined_products(*read_feeds(spark, folder))


def chargeback_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return each chargeback's latest version with the amount approved before it."""
    notices, payments = (
        read_table(spark, folder, name) for name in ("chargebacks", "pagamentos")
    )
    return materialize(chargebacks.chargeback_ledger(notices, payments))


def chargeback_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative chargeback rate by month for each monthly cohort of paid orders."""
    payments, notices = (
        read_table(spark, folder, name) for name in ("pagamentos", "chargebacks")
    )
    return chargebacks.chargeback_vintages(payments, notices)
