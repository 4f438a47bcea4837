"""Check crawl depths against a reference breadth-first search on a synthetic site."""

import json
import random

from tests.support import assert_same_rows, frame, collect_records
from tradeloom.operators.crawl import compute_page_depths


def test_depths_match_bfs_on_graph_with_cycles_and_long_chain(spark):
    rng = random.Random(3)
    links = {page: [rng.randrange(60) for _ in range(2)] for page in range(80)}
    links[0].append(100)
    links |= {page: [page + 1, 0] for page in range(100, 115)}

    def make_response(seq: int, kind: str, targets: list[int]) -> dict:
        anchors = [{"href": f"/{target}", "content": "Testland"} for target in targets]
        body = json.dumps({"query": {"results": {"a": anchors}}})
        return {
            "seq": seq,
            "kind": kind,
            "request_key": "t",
            "path": f"/{seq}",
            "body": body,
        }

    depths, queue = {0: 0}, [0]
    for page in queue:
        for target in links.get(page, ()):
            if target not in depths:
                depths[target] = depths[page] + 1
                queue.append(target)
    responses = [
        make_response(page, "country", targets) for page, targets in links.items()
    ]
    responses_df = frame(
        spark, "crawl_responses", [make_response(-1, "index", [0]), *responses]
    )
    expected = [(f"/{page}", depth, False) for page, depth in depths.items()]
    assert_same_rows(collect_records(compute_page_depths(responses_df)), expected)
