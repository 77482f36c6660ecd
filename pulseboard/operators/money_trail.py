"""Follow stolen money from account to account.

Money can be passed on for a limited time after it arrives.  The search moves
over pairs of account and step, not over transactions: all that an account
sends in one step is reached together, so an account that receives or sends
a large part of the log costs a few rows a step instead of a join of all its
receipts with all its payments.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.scoring import plain_text
from pulseboard.runtime import cut_lineage

WINDOW = 24
FOLDED = 8  # rounds after which the tables of earlier rounds are written as one


def money_trail(transactions: DataFrame, window: int = WINDOW) -> DataFrame:
    """Transactions that are fraud (hop 0) or pass on money from the trail.

    A sender passes money on when it received a transaction on the trail 1 to
    ``window`` steps earlier; ``hop`` is the fewest links back to a fraud.  Deposits
    (CASH_IN) move no money between the two parties and take no part.  There is one
    round of the search for each hop, and each starts from written tables.
    """
    moves = (transactions.where(plain_text("transaction_type") != "cash_in")
             .select("transaction_id", "step", "sender_id", "receiver_id", "amount",
                     F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("stolen")))
    sends = cut_lineage(moves.select(F.col("sender_id").alias("account"), "step").distinct(), "sends")
    # Receipts matter only where the receiver sends money itself.
    senders = sends.select(F.col("account").alias("receiver_id")).distinct()
    passed = moves.join(senders, "receiver_id", "left_semi")
    links = cut_lineage(passed.select(F.col("sender_id").alias("account"), "step", "receiver_id").distinct(), "links")
    received = passed.where("stolen").select("receiver_id", "step").distinct()
    reached = [sends.where("false").withColumn("hop", F.lit(0))]
    for hop in count(1):
        later = F.explode(F.sequence(F.col("step") + 1, F.col("step") + window)).alias("step")
        open_ = received.select(F.col("receiver_id").alias("account"), later).distinct()
        known = reduce(DataFrame.unionByName, reached)
        new = cut_lineage(sends.join(open_, ["account", "step"], "left_semi").join(known, ["account", "step"], "left_anti")
                          .withColumn("hop", F.lit(hop)), "reached")
        if new.isEmpty():
            break
        reached.append(new)
        if len(reached) > FOLDED:
            reached = [cut_lineage(reduce(DataFrame.unionByName, reached), "reached")]
        received = links.join(new, ["account", "step"], "left_semi").select("receiver_id", "step").distinct()
    hops = reduce(DataFrame.unionByName, reached).withColumnRenamed("account", "sender_id")
    return (moves.join(hops, ["sender_id", "step"], "left")
            .withColumn("hop", F.when(F.col("stolen"), 0).otherwise(F.col("hop"))).where("hop IS NOT NULL")
            .select("transaction_id", "step", "sender_id", "receiver_id", "amount", "hop"))


# Receipts on the trail, with every number of hops that leads to them.
FRAUD_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE moves AS (SELECT * FROM fin_transactions WHERE lower(trim(transaction_type)) <> 'cash_in'),
trail(account, step, hop) AS (
  SELECT receiver_id, step, 0 FROM moves WHERE is_fraud = 1
  UNION
  SELECT m.receiver_id, m.step, t.hop + 1 FROM trail t JOIN moves m
  ON m.sender_id = t.account AND m.step BETWEEN t.step + 1 AND t.step + {WINDOW}),
passed AS (
  SELECT m.transaction_id, min(t.hop) + 1 AS hop FROM moves m JOIN trail t
  ON m.sender_id = t.account AND m.step BETWEEN t.step + 1 AND t.step + {WINDOW} GROUP BY 1)
SELECT transaction_id, step, sender_id, receiver_id, amount, CAST(CASE WHEN is_fraud = 1 THEN 0 ELSE hop END AS INTEGER) AS hop
FROM moves LEFT JOIN passed USING (transaction_id) WHERE is_fraud = 1 OR hop IS NOT NULL
"""
