"""Brute-force reference implementations of each operator, for small in-memory datasets."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import xxhash

WORD = r"[^\x20\x09-\x0D]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def _ngrams(words: Sequence, length: int) -> list[tuple]:
    return (
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        if length
        else []
    )


def compute_text_statistics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    counts = Counter(_ngrams(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(_ngrams(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def find_base_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_chat_digests(turns: Iterable[Sequence]) -> list[tuple]:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    rows = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        rows.append(
            (
                conv_id,
                len(conv_turns),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return rows


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def compute_ngram_overlap(
    docs: Iterable[Sequence], items: Iterable[Sequence], width: int = 10
) -> list[tuple]:
    """Return doc_id, n_words, n_hit and the sorted ids of matching benchmark items for each document."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for item_ngram in _ngrams(terms(text), min(width, len(terms(text)))):
            items_by_ngram[item_ngram].add("" if item_id is None else str(item_id))
    lengths, rows = set(map(len, items_by_ngram)), []
    for doc_id, text in docs:
        words = terms(text)
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(_ngrams(words, length))
            if ngram in items_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(
                    {item for _, ngram in matches for item in items_by_ngram[ngram]}
                ),
            )
        )
    return rows


def remove_duplicate_passages(
    docs: Iterable[Sequence], least_words: int, least_lines: int
) -> list[tuple]:
    """Deduplicate passages by comparing each with all earlier ones.

    Document ids must be unique. Only passages of up to `least_lines` lines need to be checked.
    """
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if re.search(WORD, line)
        ]
        duplicate_indices = set()
        for length in range(1, least_lines + 1):
            for indices in _ngrams(nonblank_indices, length):
                passage = tuple(
                    lines[index].strip(" \t\r\x0b\x0c") for index in indices
                )
                if passage in seen and (
                    length == least_lines
                    or len(re.findall(WORD, " ".join(passage))) >= least_words
                ):
                    duplicate_indices.update(indices)
                seen.add(passage)
        for index in sorted(set(range(len(lines))) - set(nonblank_indices)):
            if index - 1 in duplicate_indices:
                duplicate_indices.add(index)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        rows.append(
            (
                doc_id,
                (
                    (deduplicated if re.search(WORD, deduplicated) else "")
                    if duplicate_indices
                    else text
                ),
            )
        )
    return rows


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(WORD, _lower(text))
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in _ngrams(words, min(3, len(words)))
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_components(fingerprints: Iterable[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, using all-pairs Hamming distance."""
    unvisited, roots = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            roots[member] = component[0]
            neighbours = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
    return roots


def find_near_duplicate_groups(docs: Sequence[Sequence]) -> list[tuple]:
    """Return each document's doc_id, hex fingerprint and the minimum doc_id in its connected component."""
    fingerprints = [compute_fingerprint(text) for _, text in docs]
    roots = find_components(fingerprints, 2)
    ids_by_root = defaultdict(set)
    for (doc_id, _), fingerprint in zip(docs, fingerprints, strict=True):
        ids_by_root[roots[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(docs, fingerprints, strict=True)
    ]
