"""Brute-force reference implementations of the corpus operators. Documents are ``(id, text)`` pairs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sliding_windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def covered_positions(starts, size):
    return {start + offset for start in starts for offset in range(size)}


def positions_to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def without_earlier_bytes(docs, size):
    encoded_docs = [
        ((text or "").encode(), float("inf") if doc_id is None else doc_id)
        for doc_id, text in docs
    ]
    first_seen = {}
    for data, sort_key in sorted(encoded_docs, key=lambda pair: -pair[1]):
        first_seen.update(dict.fromkeys(sliding_windows(data, size), sort_key))
    for (doc_id, _), (data, sort_key) in zip(docs, encoded_docs):
        removed = covered_positions(
            [
                pos
                for pos, window in enumerate(sliding_windows(data, size))
                if first_seen[window] < sort_key
            ],
            size,
        )
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        yield doc_id, len(data), len(removed), positions_to_spans(
            removed
        ), deduped_bytes


def without_repeated_words(docs, size):
    tokenized_docs = [tuple(split_words(text)) for _, text in docs]
    counts = Counter(
        window for words in tokenized_docs for window in sliding_windows(words, size)
    )
    for (doc_id, _), words in zip(docs, tokenized_docs):
        removed = covered_positions(
            [
                pos
                for pos, window in enumerate(sliding_windows(words, size))
                if counts[window] > 1
            ],
            size,
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), positions_to_spans(
            removed
        ), deduped_text


def count_shingles(text, size=5):
    words = tuple(split_words(lower_ascii(text)))
    return Counter(sliding_windows(words, min(size, len(words))) if words else [])


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_clusters(docs, threshold=0.8):
    ids_by_text = defaultdict(list)
    ids_by_shingle = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    shingles_by_id = {ids[0]: count_shingles(text) for text, ids in ids_by_text.items()}
    for doc_id, shingles in shingles_by_id.items():
        for shingle in shingles:
            ids_by_shingle[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, ids_by_shingle.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if weighted_jaccard(shingles_by_id[a], shingles_by_id[b]) >= threshold
    ]
    edges += [(ids[0], doc_id) for ids in ids_by_text.values() for doc_id in ids]
    return find_component_roots([doc_id for doc_id, _ in docs], edges)


def measure_contamination(docs, benchmark_items, size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tuple(extract_terms(text)):
            for window in sliding_windows(words, min(size, len(words))):
                item_ids_by_ngram[window].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tuple(extract_terms(text))
        covered = set()
        matched_ids = set()
        for length in ngram_lengths:
            for pos, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_ngram:
                    covered |= covered_positions([pos], length)
                    matched_ids |= item_ids_by_ngram[window] - {None}
        yield doc_id, len(words), len(covered), sorted(matched_ids), bool(
            covered
        ) and 20 * len(covered) >= len(words)


def compute_text_stats(text):
    """Return the counts of words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 3))
    repeated = covered_positions(
        [
            pos
            for pos, window in enumerate(sliding_windows(words, 3))
            if counts[window] > 1
        ],
        3,
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_strong_secrets(text):
    """Return ``(start, end, kind)`` spans sorted by start offset, with ties broken by pattern order."""
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (*match.span(), kind)
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])
