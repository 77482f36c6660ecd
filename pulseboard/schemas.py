"""Declared schemas of the raw source tables and the staging layer.

Every raw table is declared up front (nothing is inferred): source files are
read with these column names and types, and the staging layer projects each
raw table to a fixed, typed column list.  Time columns arrive as ISO-8601
text in the raw layer and become ``timestamp_ntz`` when staged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Raw tables as the source extracts carry them (column order of the files).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "saas_customers": _struct(
        ("customer_id", S), ("company_name", S), ("industry", S), ("country", S),
        ("plan", S), ("segment", S), ("mrr", D), ("arr", D), ("email", S),
        ("customer_since", S), ("is_churned", B), ("churned_at", S),
        ("created_at", S), ("updated_at", S), ("_loaded_at", TS)),
    "saas_accounts": _struct(
        ("account_id", S), ("customer_id", S), ("plan", S), ("contract_value", D),
        ("billing_cycle", S), ("start_date", S), ("renewal_date", S),
        ("auto_renew", B), ("created_at", S), ("updated_at", S), ("_loaded_at", TS)),
    "product_sessions": _struct(
        ("session_id", S), ("customer_id", S), ("session_date", S),
        ("duration_mins", D), ("device", S), ("created_at", S), ("_loaded_at", TS)),
    "feature_usage": _struct(
        ("usage_id", S), ("customer_id", S), ("feature_name", S), ("usage_count", L),
        ("usage_date", S), ("created_at", S), ("_loaded_at", TS)),
    "support_tickets": _struct(
        ("ticket_id", S), ("customer_id", S), ("subject", S), ("severity", S),
        ("status", S), ("resolution_hours", D), ("created_at", S), ("resolved_at", S),
        ("updated_at", S), ("_loaded_at", TS)),
    "payments": _struct(
        ("payment_id", S), ("invoice_id", S), ("customer_id", S), ("amount_paid", D),
        ("currency", S), ("method", S), ("status", S), ("paid_at", S),
        ("created_at", S), ("_loaded_at", TS)),
    "nps_responses": _struct(
        ("response_id", S), ("customer_id", S), ("score", L), ("category", S),
        ("comment", S), ("submitted_at", S), ("created_at", S), ("_loaded_at", TS)),
    "fin_customers": _struct(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("country", S), ("segment", S), ("kyc_status", S),
        ("is_active", B), ("created_at", S), ("updated_at", S), ("_loaded_at", TS)),
    "fin_accounts": _struct(
        ("account_id", S), ("customer_id", S), ("account_type", S), ("balance", D),
        ("currency", S), ("status", S), ("opened_at", S), ("created_at", S),
        ("updated_at", S), ("_loaded_at", TS)),
    "fin_cards": _struct(
        ("card_id", S), ("account_id", S), ("customer_id", S), ("card_type", S),
        ("card_network", S), ("status", S), ("issued_at", S), ("expires_at", S),
        ("last_used_at", S), ("created_at", S), ("updated_at", S), ("_loaded_at", TS)),
    "fin_loans": _struct(
        ("loan_id", S), ("customer_id", S), ("amount", D), ("currency", S),
        ("interest_rate", D), ("term_months", L), ("purpose", S), ("status", S),
        ("disbursed_at", S), ("due_date", S), ("created_at", S), ("updated_at", S),
        ("_loaded_at", TS)),
    "fin_repayments": _struct(
        ("repayment_id", S), ("loan_id", S), ("customer_id", S), ("amount_due", D),
        ("amount_paid", D), ("status", S), ("due_date", S), ("paid_at", S),
        ("created_at", S), ("_loaded_at", TS)),
    "saas_contacts": _struct(
        ("contact_id", S), ("customer_id", S), ("first_name", S), ("last_name", S),
        ("email", S), ("role", S), ("is_primary", B), ("created_at", S),
        ("updated_at", S), ("_loaded_at", TS)),
    "saas_invoices": _struct(
        ("invoice_id", S), ("customer_id", S), ("amount", D), ("currency", S),
        ("status", S), ("invoice_date", S), ("due_date", S), ("created_at", S),
        ("updated_at", S), ("_loaded_at", TS)),
    # Transaction log after loading: sequential id, renamed columns, integer
    # fraud flags as the payment log carries them.
    "fin_transactions": _struct(
        ("transaction_id", S), ("step", L), ("transaction_type", S), ("amount", D),
        ("sender_id", S), ("sender_old_balance", D), ("sender_new_balance", D),
        ("receiver_id", S), ("receiver_old_balance", D), ("receiver_new_balance", D),
        ("is_fraud", L), ("is_flagged_fraud", L), ("_loaded_at", TS)),
}

# The twelve monitored source tables, in load order.
SOURCE_TABLES: tuple[str, ...] = (
    "saas_customers", "saas_accounts", "product_sessions", "feature_usage",
    "support_tickets", "payments", "nps_responses", "fin_customers",
    "fin_accounts", "fin_cards", "fin_loans", "fin_repayments",
)

# Source-system namespace of each raw table.
NAMESPACES: dict[str, str] = {
    "saas_customers": "saas_crm",
    "saas_accounts": "saas_crm",
    "product_sessions": "saas_product",
    "feature_usage": "saas_product",
    "support_tickets": "saas_support",
    "payments": "saas_billing",
    "nps_responses": "saas_nps",
    "fin_customers": "fintech_accounts",
    "fin_accounts": "fintech_accounts",
    "fin_cards": "fintech_cards",
    "fin_loans": "fintech_loans",
    "fin_repayments": "fintech_loans",
    "saas_contacts": "saas_crm",
    "saas_invoices": "saas_billing",
    "fin_transactions": "fintech_transactions",
}


@dataclass(frozen=True)
class StageSpec:
    """How one raw table becomes a staging view."""

    raw_table: str
    columns: tuple[str, ...]
    time_columns: tuple[str, ...] = ()
    int_flags: tuple[str, ...] = ()


STAGE_SPECS: dict[str, StageSpec] = {
    "stg_saas_customers": StageSpec(
        "saas_customers",
        ("customer_id", "company_name", "email", "industry", "country", "plan",
         "segment", "mrr", "arr", "is_churned", "customer_since", "churned_at",
         "created_at", "updated_at"),
        ("customer_since", "churned_at", "created_at", "updated_at")),
    "stg_saas_accounts": StageSpec(
        "saas_accounts",
        ("account_id", "customer_id", "plan", "contract_value", "billing_cycle",
         "auto_renew", "start_date", "renewal_date", "created_at", "updated_at"),
        ("start_date", "renewal_date", "created_at", "updated_at")),
    "stg_saas_sessions": StageSpec(
        "product_sessions",
        ("session_id", "customer_id", "session_date", "duration_mins", "device",
         "created_at"),
        ("session_date", "created_at")),
    "stg_saas_feature_usage": StageSpec(
        "feature_usage",
        ("usage_id", "customer_id", "feature_name", "usage_count", "usage_date",
         "created_at"),
        ("usage_date", "created_at")),
    "stg_saas_tickets": StageSpec(
        "support_tickets",
        ("ticket_id", "customer_id", "subject", "severity", "status",
         "resolution_hours", "created_at", "resolved_at", "updated_at"),
        ("created_at", "resolved_at", "updated_at")),
    "stg_saas_payments": StageSpec(
        "payments",
        ("payment_id", "invoice_id", "customer_id", "amount_paid", "currency",
         "method", "status", "paid_at", "created_at"),
        ("paid_at", "created_at")),
    "stg_saas_nps_responses": StageSpec(
        "nps_responses",
        ("response_id", "customer_id", "score", "category", "comment",
         "submitted_at", "created_at"),
        ("submitted_at", "created_at")),
    "stg_fintech_customers": StageSpec(
        "fin_customers",
        ("customer_id", "first_name", "last_name", "email", "phone", "country",
         "segment", "kyc_status", "is_active", "created_at", "updated_at"),
        ("created_at", "updated_at")),
    "stg_fintech_accounts": StageSpec(
        "fin_accounts",
        ("account_id", "customer_id", "account_type", "balance", "currency",
         "status", "opened_at", "created_at", "updated_at"),
        ("opened_at", "created_at", "updated_at")),
    "stg_fintech_cards": StageSpec(
        "fin_cards",
        ("card_id", "account_id", "customer_id", "card_type", "card_network",
         "status", "issued_at", "expires_at", "last_used_at", "created_at",
         "updated_at"),
        ("issued_at", "expires_at", "last_used_at", "created_at", "updated_at")),
    "stg_fintech_loans": StageSpec(
        "fin_loans",
        ("loan_id", "customer_id", "amount", "currency", "interest_rate",
         "term_months", "purpose", "status", "disbursed_at", "due_date",
         "created_at", "updated_at"),
        ("disbursed_at", "due_date", "created_at", "updated_at")),
    "stg_fintech_repayments": StageSpec(
        "fin_repayments",
        ("repayment_id", "loan_id", "customer_id", "amount_due", "amount_paid",
         "status", "due_date", "paid_at", "created_at"),
        ("due_date", "paid_at", "created_at")),
    "stg_saas_contacts": StageSpec(
        "saas_contacts",
        ("contact_id", "customer_id", "first_name", "last_name", "email", "role",
         "is_primary", "created_at", "updated_at"),
        ("created_at", "updated_at")),
    "stg_saas_invoices": StageSpec(
        "saas_invoices",
        ("invoice_id", "customer_id", "amount", "currency", "status",
         "invoice_date", "due_date", "created_at", "updated_at"),
        ("invoice_date", "due_date", "created_at", "updated_at")),
    "stg_fintech_transactions": StageSpec(
        "fin_transactions",
        ("transaction_id", "step", "transaction_type", "amount", "sender_id",
         "sender_old_balance", "sender_new_balance", "receiver_id",
         "receiver_old_balance", "receiver_new_balance", "is_fraud",
         "is_flagged_fraud"),
        (), ("is_fraud", "is_flagged_fraud")),
}


def simple_type_name(dtype: T.DataType) -> str:
    """Short type name as the catalog reports it (string, double, bigint...)."""
    return dtype.simpleString()
