"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

from tests.compare import read_table_rows


def read_messages(data_dir: str) -> list[dict]:
    """Read the dataset's topic records and decode each payload into `message`."""
    records = read_table_rows(data_dir, "topic_records")
    for record in records:
        payload = record["payload"]
        record["message"] = (
            None if payload is None else payload.decode(errors="replace")
        )
    return records


def read_keys(data_dir: str) -> set[str]:
    """Read the keys from the dataset's `lookup_keys` table."""
    return {row["message"] for row in read_table_rows(data_dir, "lookup_keys")}


def message_counts(data_dir: str) -> Counter:
    """Count records per non-null message."""
    return Counter(
        row["message"] for row in read_messages(data_dir) if row["message"] is not None
    )


def miss_counts(data_dir: str) -> dict[str, int]:
    """Return `message_counts` for messages that match no lookup key."""
    keys = read_keys(data_dir)
    return {
        text: count
        for text, count in message_counts(data_dir).items()
        if text not in keys
    }


def one_edit_pairs(
    left: Iterable[str], right: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield all pairs that differ by exactly one insertion, deletion or substitution."""
    by_length = defaultdict(list)
    for text in right:
        by_length[len(text)].append(text)
    for a in left:
        for b in by_length[len(a) - 1] + by_length[len(a)] + by_length[len(a) + 1]:
            if a != b and (a[:3] == b[:3] or a[-3:] == b[-3:] or len(a) < 8):
                prefix_len = len(commonprefix([a, b]))
                suffix_a = a[prefix_len:]
                suffix_b = b[prefix_len:]
                if suffix_a[1:] in (suffix_b, suffix_b[1:]) or suffix_a == suffix_b[1:]:
                    yield a, b


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    root_by_node = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                frontier.extend(neighbours[node])
    return root_by_node
