"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

These are the entry points a scheduler calls.  Pure models stay lazy (the
caller decides when to run them); jobs that publish tables write under the
lake folder inside the session's shared checkpoint folder and return a
frame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import monitors, quality, reports, rules, sketches, validation
from pulseboard.operators import billing, feedback, groups, history, lending, money_trail, quarantine, timeline
from pulseboard.plans.context import NOW, Sources
from pulseboard.runtime import lake_root, new_run_id, path_exists
from pulseboard.schemas import NAMESPACES, RAW_SCHEMAS, SOURCE_TABLES
from pulseboard.sources import csv_io, loader
from pulseboard.sources.raw import read_as_stored, source_path
from pulseboard.sources.tables import replace_table, table_path

STAGED_VIEWS = {
    "saas_customers": "stg_saas_customers", "saas_accounts": "stg_saas_accounts",
    "product_sessions": "stg_saas_sessions", "feature_usage": "stg_saas_feature_usage",
    "support_tickets": "stg_saas_tickets", "payments": "stg_saas_payments",
    "nps_responses": "stg_saas_nps_responses", "fin_customers": "stg_fintech_customers",
    "fin_accounts": "stg_fintech_accounts", "fin_cards": "stg_fintech_cards",
    "fin_loans": "stg_fintech_loans", "fin_repayments": "stg_fintech_repayments",
}


def staged_tables(src: Sources) -> dict[str, DataFrame]:
    """The twelve staged tables, keyed by their raw table names."""
    return {t: src.staged(v) for t, v in STAGED_VIEWS.items()}


def optional_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Staged contacts, invoices and transactions, as far as their extracts are delivered."""
    src = Sources(spark, source_dir)
    views = {"saas_contacts": "stg_saas_contacts", "saas_invoices": "stg_saas_invoices",
             "fin_transactions": "stg_fintech_transactions"}
    return {t: src.staged(v) for t, v in views.items() if path_exists(spark, source_path(source_dir, t))}


def raw_tables(src: Sources) -> dict[str, DataFrame]:
    """The twelve raw tables as read with their declared schemas."""
    return {t: src.raw(t) for t in SOURCE_TABLES}


# Staging views -----------------------------------------------------------------

def stage_saas_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of SaaS customers (every row, times as timestamps)."""
    return Sources(spark, source_dir).staged("stg_saas_customers")


def stage_saas_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of SaaS contract accounts."""
    return Sources(spark, source_dir).staged("stg_saas_accounts")


def stage_saas_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of product sessions; repeated rows stay repeated."""
    return Sources(spark, source_dir).staged("stg_saas_sessions")


def stage_saas_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of daily feature use."""
    return Sources(spark, source_dir).staged("stg_saas_feature_usage")


def stage_saas_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of support tickets."""
    return Sources(spark, source_dir).staged("stg_saas_tickets")


def stage_saas_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of invoice payments."""
    return Sources(spark, source_dir).staged("stg_saas_payments")


def stage_saas_nps_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of NPS survey responses."""
    return Sources(spark, source_dir).staged("stg_saas_nps_responses")


def stage_saas_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of customer contacts."""
    return Sources(spark, source_dir).staged("stg_saas_contacts")


def stage_saas_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of SaaS invoices."""
    return Sources(spark, source_dir).staged("stg_saas_invoices")


def stage_fintech_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of bank customers."""
    return Sources(spark, source_dir).staged("stg_fintech_customers")


def stage_fintech_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of bank accounts."""
    return Sources(spark, source_dir).staged("stg_fintech_accounts")


def stage_fintech_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of payment cards."""
    return Sources(spark, source_dir).staged("stg_fintech_cards")


def stage_fintech_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of loans."""
    return Sources(spark, source_dir).staged("stg_fintech_loans")


def stage_fintech_repayments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging view of loan instalment repayments."""
    return Sources(spark, source_dir).staged("stg_fintech_repayments")


# Pillars -----------------------------------------------------------------------

def saas_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement pillar: recency, 30-day frequency and breadth of product use."""
    return Sources(spark, source_dir).engagement()


def saas_commercial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commercial pillar per contract account: auto-renewal, renewal exposure, payment trouble."""
    return Sources(spark, source_dir).commercial()


def saas_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support pillar: recent ticket volume, high-severity tickets, resolution time."""
    return Sources(spark, source_dir).support()


def saas_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment pillar from each customer's latest NPS category."""
    return Sources(spark, source_dir).sentiment()


def fintech_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity pillar: share of active accounts and card recency."""
    return Sources(spark, source_dir).activity()


def fintech_repayment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment pillar: late and missed instalments and defaulted loans."""
    return Sources(spark, source_dir).repayment()


def fintech_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compliance pillar: KYC status and active flag."""
    return Sources(spark, source_dir).compliance()


# Data quality ------------------------------------------------------------------

def duplicate_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in the staged tables."""
    return quality.duplicate_primary_keys(staged_tables(Sources(spark, source_dir)))


def missing_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column, pass or fail."""
    return quality.missing_required_values(staged_tables(Sources(spark, source_dir)))


def unexpected_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """NPS scores outside 0-10 with their counts."""
    return quality.unexpected_category_values(
        Sources(spark, source_dir).staged("stg_saas_nps_responses"))


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent."""
    return quality.orphan_child_rows(raw_tables(Sources(spark, source_dir)))


def empty_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitored raw tables without rows."""
    return quality.check_not_empty(monitors.row_counts(raw_tables(Sources(spark, source_dir)), NOW))


def null_rate_threshold_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitored columns whose rounded NULL rate exceeds five percent."""
    return quality.check_null_rate(monitors.null_rates(raw_tables(Sources(spark, source_dir)), now=NOW))


def quality_assertion_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All assertions over staged tables, marts and monitors; one row per
    assertion.  (The nightly command fails when any of them does.)"""
    src = Sources(spark, source_dir)
    raw = raw_tables(src)
    return quality.quality_report(staged_tables(src), src.health(), src.risk(),
                                  monitors.row_counts(raw, NOW), monitors.null_rates(raw, now=NOW),
                                  optional=optional_tables(spark, source_dir))


# Monitors ----------------------------------------------------------------------

def source_freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of each raw table's newest load stamp with pass/warn/error."""
    return monitors.source_freshness(raw_tables(Sources(spark, source_dir)), NOW)


def row_count_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of this run, replacing the row-count monitor table."""
    counts = monitors.row_counts(raw_tables(Sources(spark, source_dir)), NOW)
    path = table_path(lake_root(spark, source_dir), "observability", "obs_row_counts")
    return replace_table(spark, counts.coalesce(1), path)


def null_rate_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL shares of this run, replacing the null-rate monitor table."""
    rates = monitors.null_rates(raw_tables(Sources(spark, source_dir)), now=NOW)
    path = table_path(lake_root(spark, source_dir), "observability", "obs_null_rates")
    return replace_table(spark, rates.coalesce(1), path)


def column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column with namespace, type and nullability."""
    return monitors.column_inventory(spark, {t: read_as_stored(spark, source_dir, t) for t in SOURCE_TABLES})


def schema_drift_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the raw tables' columns after this run."""
    current = monitors.column_inventory(spark, {t: read_as_stored(spark, source_dir, t) for t in SOURCE_TABLES})
    path = table_path(lake_root(spark, source_dir), "snapshots", "schema_snapshot")
    return history.snapshot_run(spark, current, path, NOW)


# Loads and exports -------------------------------------------------------------

def raw_source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the twelve source extracts into the raw tables; rows per source."""
    lake = lake_root(spark, source_dir)
    return loader.raw_source_load(spark, source_dir, lake, NOW, run_id=new_run_id())


def catalog_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables, then discover and count every table in the source
    namespaces of the catalog."""
    raw_source_load(spark, source_dir)
    return loader.catalog_row_counts(spark, {NAMESPACES[t] for t in SOURCE_TABLES})


def csv_export_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the SaaS customer table as headed CSV and read it back by name."""
    src = Sources(spark, source_dir)
    path = f"{lake_root(spark, source_dir)}/exports/saas_customers_csv/run={new_run_id()}"
    csv_io.csv_export(src.raw("saas_customers"), path)
    return csv_io.csv_ingest(spark, path, RAW_SCHEMAS["saas_customers"])


# Rules -------------------------------------------------------------------------

def nps_category_derivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """NPS category derived from the score, and whether the stored one agrees."""
    return rules.nps_category_derivation(Sources(spark, source_dir).staged("stg_saas_nps_responses"))


def contract_terms_derivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment, annual value and renewal date derived from plan, MRR and start."""
    return rules.contract_terms_derivation(Sources(spark, source_dir).staged("stg_saas_customers"))


def invoice_schedule_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly invoices each subscription implies up to the run date."""
    src = Sources(spark, source_dir)
    return rules.invoice_schedule(src.staged("stg_saas_customers"), src.as_of)


def repayment_schedule_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalments each loan has fallen due for by the run date."""
    src = Sources(spark, source_dir)
    return rules.repayment_schedule(src.staged("stg_fintech_loans"), src.as_of)


# Reports -----------------------------------------------------------------------

def top_health_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-scoring rows of the health mart."""
    return reports.top_health_customers(Sources(spark, source_dir).health())


def bottom_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty lowest risk scores, for collections review."""
    return reports.bottom_risk_customers(Sources(spark, source_dir).risk())


def mrr_at_risk_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, churned customers and MRR per health tier and segment."""
    return reports.mrr_at_risk_by_tier(Sources(spark, source_dir).health())


def renewal_exposure_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manually renewing contracts due within 90 days, with health."""
    return reports.renewal_exposure(Sources(spark, source_dir).health())


def segment_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health mix, churn and MRR per customer segment and plan."""
    return reports.segment_health_summary(Sources(spark, source_dir).health())


def duplicate_account_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding several contract accounts, with their ids."""
    return reports.duplicate_account_customers(Sources(spark, source_dir).staged("stg_saas_accounts"))


def nps_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net promoter score per month of submission."""
    return reports.nps_monthly_trend(Sources(spark, source_dir).staged("stg_saas_nps_responses"))


def daily_product_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, active customers and minutes per day."""
    return reports.daily_product_activity(Sources(spark, source_dir).staged("stg_saas_sessions"))


def feature_adoption_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, usage days and total use per feature."""
    return reports.feature_adoption_summary(Sources(spark, source_dir).staged("stg_saas_feature_usage"))


def payment_failure_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment failure and lateness rates per method."""
    return reports.payment_failure_by_method(Sources(spark, source_dir).staged("stg_saas_payments"))


def loan_portfolio_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan count, borrowers, principal and mean rate per status."""
    return reports.loan_portfolio_by_status(Sources(spark, source_dir).staged("stg_fintech_loans"))


def card_dormancy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards per status by recency of use."""
    src = Sources(spark, source_dir)
    return reports.card_dormancy_report(src.staged("stg_fintech_cards"), src.as_of)


def support_backlog_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets per severity with customers and age."""
    src = Sources(spark, source_dir)
    return reports.support_backlog_by_severity(src.staged("stg_saas_tickets"), src.as_of)


def repayment_arrears_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late instalments bucketed by days paid late."""
    return reports.repayment_arrears_aging(Sources(spark, source_dir).staged("stg_fintech_repayments"))


# Score validation --------------------------------------------------------------

def health_outcome_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each health pillar for churned against retained customers."""
    health = Sources(spark, source_dir).health()
    return validation.outcome_gap(health, validation.HEALTH_MEASURES, "is_churned")


def risk_outcome_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each risk pillar by repayment problem and by active flag."""
    risk = Sources(spark, source_dir).risk()
    parts = [validation.outcome_gap(risk, validation.RISK_MEASURES, o)
             .select(F.lit(o).alias("outcome"), "*") for o in ("has_repayment_problem", "is_active")]
    return quality.union_all(parts)


def health_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per 5-point health-score bucket, with the step between buckets."""
    return validation.score_histogram(Sources(spark, source_dir).health(), "health_score", "is_churned")


def risk_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment-problem rate per 5-point risk-score bucket."""
    return validation.score_histogram(Sources(spark, source_dir).risk(), "risk_health_score",
                                      "has_repayment_problem")


def health_tier_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per health tier: size, churn rate, share of all churners, base rate."""
    return validation.tier_capture(Sources(spark, source_dir).health(), "health_tier", "is_churned")


def risk_tier_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per risk tier: size, problem rate, share of all problems, base rate."""
    return validation.tier_capture(Sources(spark, source_dir).risk(), "risk_tier", "has_repayment_problem")


def signal_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of mart rows whose pillars rest on real data."""
    src = Sources(spark, source_dir)
    return validation.signal_coverage(src.health(), src.risk())


def constant_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score inputs that hardly vary within a cohort."""
    src = Sources(spark, source_dir)
    return validation.constant_signals(src.health(), src.risk())


# Approximate summaries ---------------------------------------------------------

def health_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate health-score deciles and quartiles per segment."""
    return sketches.grouped_quantiles(Sources(spark, source_dir).health(), "segment", "health_score")


def daily_active_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active customers per day, exact sessions."""
    return sketches.daily_active_customers(Sources(spark, source_dir).staged("stg_saas_sessions"))


def session_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers generating at least one percent of all sessions."""
    return sketches.heavy_hitters(Sources(spark, source_dir).staged("stg_saas_sessions"), "customer_id")


# Marts (lazy) ------------------------------------------------------------------

def saas_customer_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer health mart as a lazy model (nothing written)."""
    return Sources(spark, source_dir).health()


def fintech_customer_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credit risk mart as a lazy model (nothing written)."""
    return Sources(spark, source_dir).risk()


# Investigations and curves -----------------------------------------------------

def fraud_money_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction that passes on stolen money, with its distance from the fraud."""
    return money_trail.money_trail(Sources(spark, source_dir).raw("fin_transactions"))


def customer_group_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """SaaS customers that belong together because they share contact people."""
    src = Sources(spark, source_dir)
    return groups.customer_groups(src.raw("saas_customers"), src.raw("saas_contacts"))


def customer_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SaaS customer's full history in time order."""
    src = Sources(spark, source_dir)
    return timeline.numbered_events(timeline.events({t: src.raw(t) for t in timeline.EVENTS}))


def invoice_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices matched with their payments, and what does not match."""
    src = Sources(spark, source_dir)
    return billing.reconcile(src.raw("saas_invoices"), src.raw("payments"), src.as_of)


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and revenue that remain of each month's new customers."""
    src = Sources(spark, source_dir)
    return billing.revenue_retention(src.raw("saas_customers"), src.as_of)


def loan_vintage_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans with a missed instalment by quarter and months on the books."""
    src = Sources(spark, source_dir)
    return lending.vintage_curves(src.raw("fin_loans"), src.raw("fin_repayments"), src.as_of)


def fraud_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What fraud took per day and payment type, and what the warning flag caught."""
    return lending.fraud_losses(Sources(spark, source_dir).raw("fin_transactions"))


def arrears_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How loans move between stages of arrears from one month end to the next."""
    src = Sources(spark, source_dir)
    return lending.roll_rates(src.raw("fin_loans"), src.raw("fin_repayments"), src.as_of)


def daily_volume_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a source delivered far fewer or far more records than usual."""
    src = Sources(spark, source_dir)
    volumes = monitors.daily_volumes({t: src.raw(t) for t in monitors.DAILY_TABLES})
    return replace_table(spark, volumes.coalesce(1), table_path(lake_root(spark, source_dir), "observability", "daily_volumes"))


def feedback_churn_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in tickets and survey comments that churned customers use more than others."""
    src = Sources(spark, source_dir)
    return feedback.churn_words(src.raw("saas_customers"), src.raw("support_tickets"), src.raw("nps_responses"))


def broken_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write sound and broken raw rows apart; the rows set aside with their reason."""
    src = Sources(spark, source_dir)
    folder = f"{lake_root(spark, source_dir)}/quarantine/{new_run_id()}"
    return quarantine.quarantine(spark, {t: src.raw(t) for t in quarantine.RULES}, folder)
