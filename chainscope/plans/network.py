"""The transfer graph: where scam funds went, which addresses are central, which belong together.

Nodes are the sender and recipient texts that are neither NULL nor empty, compared exactly.
The graph algorithms live in `chainscope.operators.graph`; this module builds their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chainscope.functions.amounts import parse_wei
from chainscope.functions.text import is_present
from chainscope.functions.time import month_label, month_start
from chainscope.operators.graph import bounded_bfs, connected_components, core_numbers, pagerank, strongly_connected_components
from chainscope.operators.lineage import cut_lineage
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI
from chainscope.plans.quality import CANONICAL_TRANSACTIONS_SQL, canonical_transactions
from chainscope.schemas import WEI


def transfer_nodes(txs: DataFrame) -> DataFrame:
    """Every present sender or recipient text, once."""
    return txs.where(is_present("from_address")).select(F.col("from_address").alias("node")) \
        .unionByName(txs.where(is_present("to_address")).select(F.col("to_address").alias("node"))) \
        .distinct()


def transfer_edges(txs: DataFrame) -> DataFrame:
    """Distinct (sender, recipient) pairs over rows whose two addresses are present."""
    return txs.where(is_present("from_address") & is_present("to_address")) \
        .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()


def scam_fund_trace(txs: DataFrame, scams: DataFrame, max_hops: int = 4) -> DataFrame:
    """Addresses reached from listed scam addresses along transfers of a positive valid value,
    with the fewest hops (1..max_hops); the listed addresses themselves are left out."""
    moving = txs.where(parse_wei("value") > 0)
    sources = scams.where(F.col("address").isNotNull()).select(F.col("address").alias("node")).distinct()
    reached = bounded_bfs(transfer_edges(moving), sources, max_hops)
    return reached.select(F.col("node").alias("address"), "hops")


def address_pagerank(txs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every address over distinct, unweighted transfer edges."""
    ranks = pagerank(transfer_nodes(txs), transfer_edges(txs), damping=damping)
    return ranks.select(F.col("node").alias("address"), "rank")


def wallet_components(txs: DataFrame) -> DataFrame:
    """Each address with its component (smallest address text linked to it through transfers in
    either direction) and the component's size. Sizes come from an aggregate that is stored
    before the join, so a giant component around an exchange is counted map-side and its rows are
    split over tasks."""
    edges = transfer_edges(txs).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    labels = cut_lineage(connected_components(transfer_nodes(txs), edges))
    sizes = cut_lineage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labels.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")


def wash_trading_rings(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Addresses that passed value round in a circle within a month, with the smallest address of their
    ring and the value they sent to and received from it.

    All months are searched at once: a node is an address in a month. A transfer to itself is a ring too.
    """
    month = month_start("block_timestamp")
    node = lambda address: F.struct("month", F.col(address).alias("address"))
    transfers = cut_lineage(canonical_transactions(txs, blocks).where((parse_wei("value") > 0) & is_present("to_address"))
        .groupBy(month.alias("month"), "from_address", "to_address").agg(F.sum(parse_wei("value")).alias("wei")) \
        .select(node("from_address").alias("src"), node("to_address").alias("dst"), "wei"))
    rings = cut_lineage(strongly_connected_components(transfers))
    ends = [rings.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("src", "dst")]
    within = transfers.where(F.col("src") != F.col("dst")).join(ends[0], "src").join(ends[1], "dst") \
        .where(F.col("of_src") == F.col("of_dst"))
    to_itself = transfers.where(F.col("src") == F.col("dst")).join(ends[0], "src", "left") \
        .select("src", "dst", "wei", F.coalesce("of_src", "src").alias("of_src"))
    nothing = F.lit(0).cast(WEI)
    sides = within.select("src", "dst", "wei", "of_src").unionByName(to_itself).select(F.col("of_src.address").alias("ring"), F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.col("wei").alias("sent"), nothing.alias("received")),
        F.struct(F.col("dst").alias("node"), nothing.alias("sent"), F.col("wei").alias("received")))))
    return sides.groupBy("node", "ring").agg(F.sum("sent").cast(WEI).alias("sent_wei"), F.sum("received").cast(WEI).alias("received_wei")) \
        .select(month_label("node.month").alias("month"), "node.address", "ring", "sent_wei", "received_wei")


WASH_TRADING_RINGS_SQL = f"""
WITH RECURSIVE transfers AS (
  SELECT {DUCKDB_MONTH} AS month, from_address AS src, to_address AS dst, sum({DUCKDB_WEI}) AS wei
  FROM ({CANONICAL_TRANSACTIONS_SQL}) WHERE {DUCKDB_WEI} > 0 AND to_address <> '' GROUP BY 1, 2, 3),
leads AS (
  SELECT month, src, dst FROM transfers
  UNION SELECT l.month, l.src, t.dst FROM leads l JOIN transfers t ON t.month = l.month AND t.src = l.dst),
circles AS (SELECT a.month, a.src, a.dst FROM leads a JOIN leads b ON b.month = a.month AND b.src = a.dst AND b.dst = a.src),
rings AS (SELECT month, src AS address, min(dst) AS ring FROM circles GROUP BY 1, 2),
within AS (SELECT t.* FROM transfers t JOIN circles c ON c.month = t.month AND c.src = t.src AND c.dst = t.dst),
sides AS (SELECT month, src AS address, wei AS sent, 0::DECIMAL(38,0) AS received FROM within
          UNION ALL SELECT month, dst, 0::DECIMAL(38,0), wei FROM within)
SELECT month, address, ring, CAST(sum(sent) AS DECIMAL(38,0)) AS sent_wei, CAST(sum(received) AS DECIMAL(38,0)) AS received_wei
FROM sides JOIN rings USING (month, address) GROUP BY 1, 2, 3
"""


def address_core_numbers(txs: DataFrame) -> DataFrame:
    """Every address with its number of trading partners and its core number: high in the densely
    connected core of the network, low in its fringe."""
    edges = transfer_edges(txs).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return core_numbers(transfer_nodes(txs), edges).select(F.col("node").alias("address"), "neighbours", F.col("core").cast("int").alias("core"))
