"""Plain one-machine versions of what the corpus operators return."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACE = " \t\n\v\f\r"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def exact_copies(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups["".join(c for c in text or "" if c not in SPACE)].append((-len(text or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], sha(content)) for content, g in groups.items() for _, i in g
    }


def quality(docs):
    out = {}
    for i, text in docs:
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        hit = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        out[i] = (
            len(w),
            sum(map(len, w)),
            sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)),
            len(hit),
            len(w) < 50 or 100 * len(hit) > 50 * len(w),
        )
    return out


def repeats(docs, length):
    data = {i: (text or "").encode() for i, text in docs}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        out[i] = (len(d), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(c for c, g in zip(d, gone) if not g)))
    return out


def shingles(text):
    w = words(lower(text))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def near_copies(docs, percent=85):
    sets = {i: shingles(text) for i, text in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        near = Counter(j for s in sets[i] for j in holders[s])
        for j, shared in near.items():
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def _luhn(digits):
    return sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal(docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    out = {}
    for i, text in docs:
        found = {k: [m.span() for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)
        out[i] = (*[len(s) for s in found.values()], sha(listed))
    return out


def plain_likelihood(docs):
    tokens = {i: [*words(lower(text)), None] for i, text in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    c = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    n, v = sum(c.values()), len(c)
    return {
        i: (held[i], len(ts), sum(c[t] > 0 for t in ts), n, sum(math.log10((c[t] + 1) / (n + v + 1)) for t in ts))
        for i, ts in tokens.items()
    }


def collocations(rows, longest=3, least=10, top=2000):
    """``rows`` has (lang, text)."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = [x for x in re.split(r"[\x20\x09]+", piece) if x]
            n[lang] += len(w)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(w[k : k + size]) for k in range(len(w) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j]
            for p, a in frequent.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def fingerprints(docs):
    import xxhash

    marks = {}
    for i, text in docs:
        w = words(lower(text))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    return marks


def close_components(marks, distance=2):
    """Smallest id reachable from each id over marks that differ in few bits."""
    first = {i: i for i in marks}
    while True:
        after = {i: min(first[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= distance) for i in marks}
        if after == first:
            return first
        first = after


def alignment(docs, encode_a, bytes_a, encode_b, bytes_b):
    """Token groups with Python loops; the encoders take the text and return ids."""
    coded, links = {}, Counter()
    for i, text in docs:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        if not text or any(b"".join(t(x) for x in ids) != (" " + text).encode() for t, ids in ((bytes_a, a), (bytes_b, b))):
            coded[i] = ([], [], [], [])
            continue
        ends = []
        for spell, ids in ((bytes_a, a), (bytes_b, b)):
            at, place = {}, 0
            for k, x in enumerate(ids):
                place += len(spell(x))
                at[place] = k
            ends.append(at)
        common = sorted(ends[0].keys() & ends[1].keys())
        pairs, groups, p, q = [], [], 0, 0
        for end in common:
            k, m = ends[0][end], ends[1][end]
            pairs.append((a[k], b[m]))
            groups.append(",".join(map(str, a[p : k + 1])) + "|" + ",".join(map(str, b[q : m + 1])))
            p, q = k + 1, m + 1
        links.update(pairs)
        coded[i] = (a, b, pairs, groups)
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    return {
        i: (
            len(a), len(b), len(groups), len(pairs), sum(links[p] == highest[p[1]] for p in pairs),
            sum(links[p] for p in pairs), sha(";".join(groups)) if a else "",
        )
        for i, (a, b, pairs, groups) in coded.items()
    }
