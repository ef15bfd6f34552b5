"""Identity resolution: link accounts beyond exact email matches using connected components."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import join_lookup
from patronage.sources.scratch import materialize, materialized

# Lowercase only A to Z: outside ASCII, case can distinguish two mailboxes.
_NORMALIZED_EMAIL_SQL = (
    "translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

HOUSEHOLD_COLUMNS = ("first_name", "last_name", "street_address", "postal_code")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    src_key, dst_key = (
        f"struct(xxhash64({seed}, {col}) AS place, {col} AS node)" for col in "ab"
    )
    return edges.groupBy(F.expr("a AS node")).agg(
        F.expr(f"min(least({src_key}, {dst_key})).node AS component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    src_mapped = join_lookup(
        edges, representatives.toDF("a", "new_a"), "a", spread_by="b"
    )
    mapped = join_lookup(
        src_mapped,
        representatives.toDF("b", "new_b"),
        "b",
        spread_by="a",
        inspect=edges,
    )
    return _symmetrize_edges(mapped.selectExpr("new_a AS a", "new_b AS b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` linked to another by an edge from ``a`` to ``b``.

    Each iteration reseeds a hash and maps every node to the lowest-hashing of itself and its
    neighbours. This shrinks any graph by a constant factor, so even long chains take O(log n)
    iterations, each smaller than the last (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with ExitStack() as stack:

        def materialize_stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        levels = []
        remaining = materialize_stage(_symmetrize_edges(edges))
        while not remaining.isEmpty():
            levels.append(
                materialize_stage(_select_representatives(remaining, seed=len(levels)))
            )
            remaining = materialize_stage(_contract_edges(remaining, levels[-1]))

        components = levels.pop() if levels else remaining.toDF("node", "component")
        for representatives in reversed(levels):
            roots = components.toDF("component", "final")
            components = join_lookup(
                representatives, roots, "component", "left", "node"
            ).selectExpr("node", "coalesce(final, component) AS component")
        return materialize(components)


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``: the lowest id among all transitively linked accounts.

    Accounts match on email, ignoring surrounding spaces and ASCII case, or on the same non-empty
    name and address. Each normalized email is a single node, and the nodes of a household are
    linked to its minimum node, so no group is expanded into all pairs.
    """
    # Blank emails must not match. Their fallback key starts with a space, unlike any trimmed email.
    node_expr = (
        f"coalesce(nullif({_NORMALIZED_EMAIL_SQL}, ''), concat(' ', id)) AS node"
    )
    account_nodes = accounts.selectExpr("id", "email", node_expr, *HOUSEHOLD_COLUMNS)

    candidates = account_nodes.filter(
        " AND ".join(f"{name} != ''" for name in HOUSEHOLD_COLUMNS)
    )
    shared_households = (
        candidates.groupBy(*HOUSEHOLD_COLUMNS)
        .agg(F.expr("min(node) AS b"), F.expr("max(node) AS last_node"))
        .filter("b != last_node")
    )
    edges = join_lookup(candidates, shared_households, HOUSEHOLD_COLUMNS).selectExpr(
        "node AS a", "b"
    )

    members = materialize(
        join_lookup(
            account_nodes, connected_components(edges), "node", "left"
        ).selectExpr("id", "email", "coalesce(component, node) AS person")
    )
    persons = members.groupBy("person").agg(
        F.expr("min(id) AS person_id"),
        F.expr("count(*) AS n_accounts"),
        F.expr("count(DISTINCT email) AS n_emails"),
    )
    return join_lookup(members, persons, "person").select("id", *persons.columns[1:])
