"""Brute-force reference implementations of the corpus operators in plain Python."""

import html
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def remove_duplicate_lines(
    texts: dict[int, str | None], window: int = 3
) -> dict[int, str | None]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r\f\v"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        covered = set()
        for start in range(len(non_blank) - window + 1):
            content = tuple(line for _, line in non_blank[start : start + window])
            if content in seen:
                covered.update(range(start, start + window))
            seen.add(content)
        removed = {non_blank[i][0] for i in covered}
        removed |= {
            n
            for i in covered
            if i + 1 in covered
            for n in range(non_blank[i][0], non_blank[i + 1][0])
        }
        cleaned[doc_id] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return cleaned


def tokenise(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_contamination(
    texts: dict[int, str | None], items: list[tuple], window: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word count and matching benchmark item IDs."""
    items_by_phrase = defaultdict(set)
    for item_id, text in items:
        words = tokenise(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            items_by_phrase[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, items_by_phrase))
    report = {}
    for doc_id, text in texts.items():
        words = tokenise(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (phrase := tuple(words[start : start + length])) in items_by_phrase:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_phrase[phrase]
        report[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items - {None}),
        )
    return report


def deduplicate_substrings(
    texts: dict[int, str | None], window: int = 35
) -> dict[int, list[bytes]]:
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    deduplicated = {}
    for doc_id, words in words_by_doc.items():
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                duplicate_mask[start : start + window] = True
        deduplicated[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return deduplicated


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
            for i in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def near_pairs(fingerprints: dict[int, int], max_distance: int) -> set[tuple[int, int]]:
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    left, right = np.nonzero(
        (np.bitwise_count(values[:, None] ^ values) <= max_distance)
        & (ids[:, None] < ids)
    )
    return set(zip(ids[left].tolist(), ids[right].tolist()))


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    pairs = near_pairs(fingerprints, max_distance)
    while any(component_ids[left] != component_ids[right] for left, right in pairs):
        for left, right in pairs:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(
        np.array(list(vectors.values())) - vectors[query_id], axis=1
    )
    return sorted(
        (score, vec_id)
        for score, vec_id in zip(distances.tolist(), vectors)
        if vec_id != query_id
    )[:k]


def extract_article_text(page: str | None) -> str:
    """Extract the article text, assuming a single `article` element containing only a headline and paragraphs."""
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = re.split("</?(?:h1|p)>", article[1] if article else "")
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))
