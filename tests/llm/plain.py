"""Plain, quadratic versions of the text operators, to compare them with."""

import hashlib
import os
import re
import zlib

import xxhash
from tokenizers import Tokenizer


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def near_duplicate_groups(docs, shingle=4, max_bits=4):
    prints = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc: (f"{prints[doc]:016x}", root(doc)) for doc in prints}


def benchmark_overlap(docs, items, window=13):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (one := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[one]
        out[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))),
                    len(hit) > 0 and 20 * len(hit) >= len(words))
    return out


def check_packing(docs, pieces, length=2048):
    """``pieces``: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for doc, *piece in pieces:
        by_doc.setdefault(doc, []).append(piece)
        by_sequence.setdefault(piece[4], []).append((piece[5], piece[1]))
    assert by_doc.keys() == {doc for doc, _ in docs}
    for doc, text in docs:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for start, size, crc, total, _, _ in sorted(by_doc[doc]):
            raw = b"".join(i.to_bytes(4, "little") for i in ids[at:at + size])
            assert (start, total, crc) == (at, len(ids), zlib.crc32(raw))
            at += size
        assert at == len(ids)
    lengths = []
    for held in by_sequence.values():
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
        lengths.append(at)
    assert max(lengths) <= length and sum(n < length for n in lengths) <= 1


def personal_data(docs):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            odd = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            return 14 <= len(digits) <= 19 and (sum(odd) + sum(digits[-1::-2])) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    out = {}
    for doc, text in docs:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(forms.items())
                 for m in re.finditer(form, text or "") if good(kind, m.group())]
        counts = [sum(s[3] == kind for s in spans) for kind in forms]
        out[doc] = (*counts, sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))))
    return out


def edited_texts(docs):
    order = sorted(((doc, text or "") for doc, text in docs), reverse=True)
    out = {}
    for i, (doc, text) in enumerate(order):
        following = order[(i + 1) % len(order)][1]
        half = len(text) // 2
        out[doc] = (len(text), sha(text[:len(text) - half] + following[:half]))
    return out


def without_repeats(docs, length=100):
    """Bytes left of each document when repeated strings of ``length`` go."""
    first, out = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if (one := raw[i:i + length]) in first:
                gone[i:i + length] = b"\1" * length
            first.add(one)
        spans = len(re.findall(b"\1+", bytes(gone)))
        left = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), sum(gone), spans, sha(left))
    return out
