"""Repeated lines against a plain count, and an index that takes in and gives up documents."""

from collections import defaultdict

import numpy as np

from meteomart.llm.cuckoo import CuckooFilter
from meteomart.llm.repeated_lines import line_key


def plain(rows):
    """Lines before, lines dropped and text left of each row, by comparing all lines."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({k: k + 32 for k in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(left).encode(), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def rows_of(ids):
    """Made-up documents with licence lines, one line that all share, short and odd lines, and nulls."""
    common = "This line stands in every document there is"
    licence = ["Permission is granted to all readers", "É" * 20, "é" * 19, "  Tail with spaces around it \t\r", "short"]
    texts = {k: "\n".join([common.upper() if k % 2 else common, f"own line of document {k:05d}", licence[k % 5], licence[k % 3], licence[k % 5]]) for k in ids}
    return [(k, t + "\n" * (k % 4), "en", "s", 0) for k, t in texts.items()]


def test_lines_are_known_by_their_trimmed_lower_case_form():
    assert line_key(b" \x0bSome LINE of some length\r") == line_key(b"some line of some length")
    assert line_key("Ü".encode() * 20) not in (None, line_key("ü".encode() * 20))
    assert line_key("ü".encode() * 19) is None


def test_filter_forgets_only_what_is_removed():
    pick = np.random.default_rng(1)
    hashes = pick.integers(0, 1 << 63, 60_000, dtype=np.uint64) * np.uint64(2)
    own = CuckooFilter.for_entries(30_000)
    own.add(hashes[:20_000])
    own.add(hashes[20_000:50_000])
    own = CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(hashes[:50_000]).all() and own.contains(hashes[50_000:]).mean() < 0.001
    own.remove(hashes[:25_000])
    assert own.contains(hashes[25_000:50_000]).all() and own.contains(hashes[:25_000]).mean() < 0.001
    own.remove(hashes[25_000:50_000])
    assert not own.table.any() and not len(own.aside)

    crowded = CuckooFilter(16)
    crowded.add(hashes[:80])
    assert len(crowded.aside) >= 16 and crowded.contains(hashes[:80]).all()
    crowded.remove(hashes[:40])
    assert crowded.contains(hashes[40:80]).all()
    crowded.remove(hashes[40:80])
    assert not crowded.table.any() and not len(crowded.aside)
