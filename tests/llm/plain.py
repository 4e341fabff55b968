"""The corpus operators' results worked out the plain way, one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs: dict, items: list, window: int = 13) -> dict:
    """doc_id: (words, words hit, item ids as strings)."""
    owners = defaultdict(set)
    for name, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[tuple(words[i : i + window])].add(str(name))
    sizes = {len(w) for w in owners}
    out = {}
    for doc_id, text in docs.items():
        words = ALNUM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if of := owners.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= of
        out[doc_id] = len(words), len(hit), sorted(found)
    return out


def without_repeats(docs: dict, window: int = 20) -> dict:
    """doc_id: (words, words removed, kept words)."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        words = WORD.findall(docs[doc_id] or "")
        drop = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                drop |= set(range(i, i + window))
            seen.add(key)
        out[doc_id] = len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop)
    return out


def without_common_lines(docs: dict, least: int = 10) -> dict:
    """doc_id: (lines, lines dropped, kept lines)."""
    key = {doc_id: [x.strip(WHITE).translate(LOWER) for x in (text or "").split("\n")] for doc_id, text in docs.items()}
    counts = Counter(k for keys in key.values() for k in set(keys) if k)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, key[doc_id], strict=True) if counts[k] < least]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def quality(text: str | None) -> tuple:
    """(words, characters in words, symbols, duplicate lines, repeated words)."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def groups(docs: dict, width: int, percent: int = 80) -> dict:
    """doc_id: (shingles, smallest document id that links lead to)."""
    sets = {}
    for doc_id, text in docs.items():
        words = WORD.findall((text or "").translate(LOWER))
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    holders = defaultdict(list)
    for doc_id in docs:
        for gram in sets[doc_id]:
            holders[gram].append(doc_id)
    root = {doc_id: doc_id for doc_id in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in docs:
        shared = Counter(b for gram in sets[a] for b in holders[gram] if b < a)
        for b, both in shared.items():
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc_id: (len(sets[doc_id]), find(doc_id)) for doc_id in docs}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data(text: str | None) -> list:
    """Strict matches as (start, number of the kind, end)."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), k, m.end()))
    return sorted(found)


def byte_contexts(texts: list, order: int) -> dict:
    """Context: how often each byte, or a text's end, counts after it."""
    seen = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * order + (text or "").encode() + b"\xff"
        for i in range(order, len(data)):
            seen[data[i - order : i]][data[i]] += 1
    for size in range(order - 1, -1, -1):
        for context in [c for c in seen if len(c) == size + 1]:
            for byte in seen[context]:
                seen[context[1:]][byte] += 1
    return seen


def byte_chance(seen: dict, context: bytes, byte: int) -> float:
    """Chance of a byte after a context, with escapes to shorter contexts."""
    chance, excluded = 1.0, set()
    while True:
        counts = {b: n for b, n in seen[context].items() if b not in excluded} if context in seen else {}
        total = sum(counts.values())
        if byte in counts:
            return chance * (2 * counts[byte] - 1) / (2 * total)
        if counts:
            chance *= len(counts) / (2 * total)
            excluded |= set(counts)
        if not context:
            return chance / (256 - len(excluded))
        context = context[1:]


def token_groups(sides: list) -> list:
    """Groups of tokens that end together: (ids of a, ids of b). ``sides``: for each tokenizer its
    (id, bytes) pairs."""
    ends = [{sum(len(b) for _, b in side[: i + 1]): i + 1 for i in range(len(side))} for side in sides]
    groups, at = [], [0, 0]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to = [ends[0][end], ends[1][end]]
        groups.append(tuple([i for i, _ in side[a:b]] for side, a, b in zip(sides, at, to, strict=True)))
        at = to
    return groups
