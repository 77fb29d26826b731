from itertools import pairwise
from random import Random

from storeferry.llm.groups import with_connected_components
from tests.builders import rows_of
from tests.llm.corpora import table


def test_finds_chain_and_star_components_across_partitions_and_batches(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    node_ids = Random(15).sample(range(-(2**40), 2**40), 130)
    chain = node_ids[:24]
    star = node_ids[24:-1]
    isolated = node_ids[-1:]
    edges = [*pairwise(chain), *((max(star), node) for node in star)] * 2
    nodes = table(
        spark, "node long, first_id long, copies long", [(n, -n, 2) for n in node_ids]
    )

    result = with_connected_components(
        nodes, table(spark, "one long, other long", edges), links_at_once=1
    )
    components = chain, star, isolated
    expected = [
        (node, min(members), -max(members), 2 * len(members))
        for members in components
        for node in members
    ]
    assert rows_of(result, "node", "group", "component_id", "component_size") == sorted(
        expected
    )
