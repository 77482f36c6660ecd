"""Groups of customers that share contact people.

Customers and addresses form a two-sided graph.  Each address first ties its
customers to the smallest of them, so one that thousands share gives a link a
customer instead of one for each pair.  The links are then shortened by turns: every
node hands its smallest neighbour to its larger ones, then to its smaller ones,
until all point straight at the smallest customer of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.scoring import cents, plain_text
from pulseboard.runtime import cut_lineage


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, least) for all nodes that are linked with a smaller one.

    ``links`` holds pairs (node, least) with least < node.  The number of rounds grows
    with the logarithm of the longest chain; links never outnumber those given.
    """
    links = cut_lineage(links.distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
        nearest = both.groupBy("node").agg(F.min("least").alias("near")).select("node", F.least("node", "near").alias("near"))
        larger = (both.where("least > node").join(nearest, "node")
                  .select(F.col("least").alias("node"), F.col("near").alias("least")).distinct())
        nearest = larger.groupBy("node").agg(F.min("least").alias("near"))
        smaller = larger.join(nearest, "node").select(F.explode(F.array("node", "least")).alias("node"), F.col("near").alias("least"))
        links = cut_lineage(smaller.where("node <> least").distinct(), "links")
    return links


def customer_groups(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per customer with its group, the group's size and revenue.

    An address is a customer's own or one of its contacts'; case and outer white
    space do not matter, blank ones link nothing.  Contacts of absent customers are ignored.
    """
    ids = customers.select("customer_id")
    address = plain_text("email").alias("address")
    held = (customers.select("customer_id", address)
            .unionByName(contacts.join(ids, "customer_id", "left_semi").select("customer_id", address))
            .where("address <> ''").distinct())
    first = held.groupBy("address").agg(F.min("customer_id").alias("least"))
    links = held.join(first, "address").where("customer_id <> least").select(F.col("customer_id").alias("node"), "least")
    group = smallest_reachable(links).select(F.col("node").alias("customer_id"), F.col("least").alias("group_id"))
    placed = customers.join(group, "customer_id", "left").select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), "mrr")
    totals = placed.groupBy("group_id").agg(F.count("*").alias("group_customers"), F.sum(cents("mrr")).cast("decimal(18,2)").alias("group_mrr"))
    return placed.join(totals, "group_id").select("customer_id", "group_id", "group_customers", "group_mrr")


CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, lower(trim(email)) AS address FROM (
    SELECT customer_id, email FROM saas_customers
    UNION ALL SELECT customer_id, email FROM saas_contacts WHERE customer_id IN (SELECT customer_id FROM saas_customers))
  WHERE trim(email) <> ''),
near AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM held a JOIN held b USING (address)),
reach(customer_id, other) AS (
  SELECT customer_id, customer_id FROM saas_customers
  UNION SELECT r.customer_id, n.other FROM reach r JOIN near n ON n.one = r.other),
placed AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER g AS group_customers,
  CAST(sum(CAST(mrr AS DECIMAL(18,2))) OVER g AS DECIMAL(18,2)) AS group_mrr
FROM placed JOIN saas_customers USING (customer_id) WINDOW g AS (PARTITION BY group_id)
"""
