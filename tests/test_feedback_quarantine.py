"""Broken rows take their dependants with them; words are compared whatever their case."""

from __future__ import annotations

from pulseboard.operators import feedback, quarantine
from pulseboard.runtime import new_run_id
from pulseboard.schemas import RAW_SCHEMAS


def table(spark, name, rows):
    """Rows given as dictionaries, all other columns NULL."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_a_chain_is_set_aside_with_its_first_cause(spark, tmp_path):
    # Made-up rows: an invoice of an unknown customer, its payments, and a bad score.
    given = {
        "saas_customers": [{"customer_id": "C1"}],
        "saas_accounts": [{"account_id": "A1"}, {"account_id": "A2", "customer_id": "C1"}, {"account_id": "A2", "customer_id": "C1"}],
        "saas_invoices": [{"invoice_id": "I1", "customer_id": "gone"}, {"invoice_id": "I2"}],
        "payments": [{"payment_id": "P1", "invoice_id": "I1"}, {"payment_id": "P2", "invoice_id": "I2"}, {"payment_id": "P3"},
                     {"payment_id": "P4", "invoice_id": "i2"}],
        "nps_responses": [{"response_id": "R1", "score": 11}, {"response_id": "R2"}, {"response_id": "R3", "score": 10}],
        "fin_accounts": [{"account_id": "F1"}],
        "fin_cards": [{"card_id": "K1", "account_id": "F1"}],
    }
    tables = {t: table(spark, t, given.get(t, [])) for t in quarantine.RULES}
    folder = f"{tmp_path}/{new_run_id()}"
    got = sorted(map(tuple, quarantine.quarantine(spark, tables, folder).collect()))
    assert got == [("fin_accounts", "F1", "missing_value", "F1"), ("fin_cards", "K1", "parent_set_aside", "F1"),
                   ("nps_responses", "R1", "bad_score", "R1"), ("payments", "P1", "parent_set_aside", "I1"),
                   ("payments", "P4", "missing_parent", "P4"), ("saas_accounts", "A1", "missing_value", "A1"),
                   ("saas_invoices", "I1", "missing_parent", "I1")]
    kept = spark.read.parquet(f"{folder}/payments/outcome=kept")
    assert sorted(r.payment_id for r in kept.collect()) == ["P2", "P3"]
    assert spark.read.parquet(f"{folder}/saas_accounts/outcome=kept").count() == 1  # the repeated row once


def test_rows_are_shuffled_once_to_judge_them_by_their_parents(spark):
    # Made-up outcomes: I1 has a sound row and a broken one, I2 only broken ones.
    invoices = spark.createDataFrame([("I1", "kept", None), ("I1", "set_aside", "I1"), ("I2", "set_aside", "C2"), ("I2", "set_aside", "C1"),
                                      (None, "kept", None)], "invoice_id string, outcome string, cause_id string")
    payments = table(spark, "payments", [{"payment_id": p, "invoice_id": i} for p, i in
                                         [("P1", "I1"), ("P2", "I2"), ("P2", "I2"), ("P3", "I3"), ("P4", None), (None, "I2"), (None, "I3"), ("P1", "I3")]])
    judged = quarantine.judge_rows(payments, quarantine.RULES["payments"], quarantine.parent_outcomes(invoices))
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = judged.select("payment_id", "invoice_id", "reason", "cause_id", "outcome").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("P1", "I1", None, None, "kept"), ("P2", "I2", "parent_set_aside", "C1", "set_aside"), ("P3", "I3", "missing_parent", "P3", "set_aside"),
        ("P4", None, None, None, "kept"), (None, "I2", "parent_set_aside", "C1", "set_aside"), (None, "I3", "missing_parent", None, "set_aside"),
        ("P1", "I3", "missing_parent", "P1", "set_aside")], key=repr)


def test_words_of_any_script_and_case(spark):
    # Made-up feedback, one text of a customer who is not known.
    customers = table(spark, "saas_customers", [{"customer_id": "C1", "is_churned": True}, {"customer_id": "C2", "is_churned": False}])
    tickets = table(spark, "support_tickets", [
        {"ticket_id": "1", "customer_id": "C1", "subject": "Übel, ÜBEL! ΟΔΟΣ 4२"}, {"ticket_id": "2", "customer_id": "C2", "subject": "übel οδος"},
        {"ticket_id": "3", "customer_id": "C2", "subject": "?!"}, {"ticket_id": "4", "customer_id": "C3", "subject": "übel"}])
    answers = table(spark, "nps_responses", [{"response_id": "1", "customer_id": "C2", "comment": "fine " * 50_000}] * 2)
    got = {r.word: tuple(r)[1:] for r in feedback.churn_words(customers, tickets, answers).collect()}
    assert got == {"übel": (2, 2, 1.0, 0.5, 2.0), "οδος": (2, 2, 1.0, 0.5, 2.0), "4२": (1, 1, 1.0, 0.0, None), "fine": (1, 1, 0.0, 0.5, 0.0)}
    nobody = feedback.churn_words(customers.where("is_churned"), tickets, answers).collect()
    assert {r.retained_share for r in nobody} == {r.lift for r in nobody} == {None}
