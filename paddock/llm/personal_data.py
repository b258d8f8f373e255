"""Personal data in text: a semi-Markov conditional random field over whole spans.

Fixed patterns find e-mail addresses, IP addresses, payment cards and telephone numbers
in their usual forms; these spans always stay. The model adds forms that the patterns
miss, such as telephone numbers without a country code. It scores each candidate span as
a whole (length, separators, groups of digits, checksum, word before it) and picks the
best set of non-overlapping spans and their kinds by dynamic programming; a span has at
most ``MAX_ATOMS`` parts, so the work is linear in the text.

The model is trained when first used, on examples made here by rule: each kind in many
written forms, and numbers that are nobody's (dates, versions, prices, keys, counters).
"""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_ATOMS = 16

#: The usual form of each kind; of an e-mail address from its @ on, see ``_addresses``.
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|\s|[^A-Za-z0-9\s]")
_WORD = re.compile(r"\S+")
_TELLING = re.compile("[0-9@]")
_CUES = {
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell"},
    "card": {"card", "visa", "mastercard", "credit", "debit"},
    "email": {"mail", "email", "e-mail", "write", "contact"},
    "ip": {"ip", "host", "address", "from"},
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that payment cards carry."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all e-mail addresses, each found from its @ in both directions.

    A search from the left would try every letter of a long word before giving it up.
    """
    free = 0
    for host in PATTERNS["email"].finditer(text):
        before = text[free : host.start()]
        name = len(before) - len(before.rstrip(_MAILBOX))
        # The next name cannot reach over this @, nor into this address if it is one.
        free = host.start() + 1
        if name:
            yield host.start() - name, host.end()
            free = host.end()


def usual_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all spans in usual form, by start, then in the order of ``KINDS``."""
    found = [(start, 0, end) for start, end in _addresses(text)]
    for order, kind in enumerate(KINDS[1:], 1):
        found += [(m.start(), order, m.end()) for m in PATTERNS[kind].finditer(text) if _holds(kind, m[0])]
    return [(start, end, KINDS[order]) for start, order, end in sorted(found)]


def _features(text: str, start: int, end: int, cue: str) -> list[str]:
    """What holds of a span as a whole."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits, letters = "".join(groups), bool(re.search("[A-Za-z]", span))
    around = text[start - 1 : start] + text[end : end + 1]
    size = next((s for s in (3, 6, 8, 11, 15, 16, 19) if len(digits) <= s), 99)
    found = [
        "any", f"digits {size}", f"letters {letters}", f"at {min(span.count('@'), 2)}", f"dots {min(span.count('.'), 4)}",
        f"groups {min(len(groups), 6)}", f"first {'+(0'['+('.find(span[0])]}", f"marks {bool(re.search('[^A-Za-z0-9 ().+@_%-]', span))}",
        f"ends {span[-1].isalnum()}", f"cut {any(c.isalnum() or c in '.-@+' for c in around if c)}",
        f"groups {min(len(groups), 6)}, letters {letters}, digits {size}",
    ]
    if not letters and len(groups) == 4 and span.count(".") == 3 and all(len(g) < 4 and int(g) < 256 for g in groups):
        found.append("four bytes")
    if not letters and size in (15, 16, 19) and luhn(digits):
        found.append("checksum")
    if not letters and [len(g) for g in groups[-2:]] == [3, 4]:
        found.append("ends in 3 and 4 digits")
    if re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span):
        found.append("mailbox")
    return found + [f"cue {kind}" for kind, words in _CUES.items() if cue in words]


def _candidates(text: str) -> Iterator[tuple[int, list[tuple[int, int, int, int, list[str]]]]]:
    """For each stretch of words with digits or @: its number of atoms, and its candidate spans
    (first atom, atom after the last, start, end, features)."""
    stretch, before = [], ""
    for word in [*_WORD.finditer(text), None]:
        if word and _TELLING.search(word[0]):
            stretch.append(word)
            continue
        if stretch:
            start, end = stretch[0].start(), stretch[-1].end()
            atoms = [m.span() for m in _ATOM.finditer(text, start, end)]
            cue, spans = before.strip(":.,;()").lower(), []
            for i, (a, _) in enumerate(atoms):
                if not (text[a].isalnum() or text[a] in "+("):
                    continue
                digits = at = 0
                for j in range(i, min(i + MAX_ATOMS, len(atoms))):
                    b, e = atoms[j]
                    digits += (e - b) * ("0" <= text[b] <= "9")
                    at += text[b] == "@"
                    if (digits >= 4 or at) and digits < 25 and text[b].isalnum():
                        spans.append((i, j + 1, a, e, _features(text, a, e, cue)))
            yield len(atoms), spans
        stretch, before = [], word[0] if word else ""


def _add(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _gradient(size: int, spans: list, gold: set, weights: dict) -> dict[tuple[str, str], float]:
    """Of the log-likelihood of the gold spans: their features less those expected by the model."""
    scored = [(i, j, k, f, sum(weights.get((k, x), 0.0) for x in f)) for i, j, _, _, f in spans for k in KINDS]
    ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
    for s in scored:
        ending[s[1]].append(s)
        starting[s[0]].append(s)
    ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    for j in range(1, size + 1):
        ahead[j] = _add([ahead[j - 1], *(ahead[s[0]] + s[4] for s in ending[j])])
    for i in range(size - 1, -1, -1):
        behind[i] = _add([behind[i + 1], *(behind[s[1]] + s[4] for s in starting[i])])
    change: dict[tuple[str, str], float] = {}
    for i, j, k, f, score in scored:
        amount = ((i, j, k) in gold) - math.exp(ahead[i] + score + behind[j] - ahead[size])
        if abs(amount) > 1e-4:
            for x in f:
                change[k, x] = change.get((k, x), 0.0) + amount
    return change


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Sentences with one span each, of a kind of ``KINDS`` or of none; all values are invented."""
    rng = random.Random(seed)
    fill = lambda form: re.sub("9", lambda _: str(rng.randrange(10)), form)
    words = ["the", "of", "and", "note", "see", "was", "for", "item", "le", "und", "que"]
    forms = {
        "email": ["ab.99@mail9.example.com", "kim@example.org", "a_b@site.example.net", "jo99@example.com", "x+9@my-site.example.org"],
        "card": ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999 999999 99999"],
        "phone": ["+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "999.999.9999", "+99 99 999 9999", "1-999-999-9999"],
        "": ["1999-99-99", "9.9.99", "9999", "$9,999.99", "99:99:99", "a9f99b9c99d9e9f99a9b9c9d99e9f9a9", "9a99f9999999999999999b9c", "v9.99.999",
             "9999999", "19999999", "99999999999999999999999", "99/99/1999", "999999", "19999999999", "999.999.999.9999999"],
    }
    examples = []
    for _ in range(count):
        kind = rng.choice(["email", "ip", "card", "phone", "", ""])
        value = ".".join(str(rng.randrange(256)) for _ in range(4)) if kind == "ip" else fill(rng.choice(forms[kind]))
        cue = rng.choice(sorted(_CUES[kind])) if kind and rng.random() < 0.3 else rng.choice(words)
        before = f"{rng.choice(words)} {cue} "
        after = rng.choice([" ", ", ", ". ", "! "]) + rng.choice(words)
        examples.append((before + value + after, [(len(before), len(before) + len(value), kind)] if kind else []))
    return examples


@lru_cache(maxsize=1)
def trained_weights(examples: int = 400, passes: int = 8) -> dict[tuple[str, str], float]:
    """Weight per kind and feature, by stochastic gradient steps on the likelihood."""
    data = []
    for text, spans in made_up_examples(examples, seed=1):
        for size, found in _candidates(text):
            gold = {(i, j, kind) for i, j, a, b, _ in found for s, e, kind in spans if (a, b) == (s, e)}
            data.append((size, found, gold))
    weights: dict[tuple[str, str], float] = {}
    squares: dict[tuple[str, str], float] = {}
    for _ in range(passes):
        for size, found, gold in data:
            for key, g in _gradient(size, found, gold, weights).items():
                squares[key] = squares.get(key, 1e-2) + g * g
                weights[key] = weights.get(key, 0.0) * 0.9999 + 0.3 * g / math.sqrt(squares[key])
    return weights


def model_spans(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[int, int, str]]:
    """The likeliest set of spans that do not overlap, and their kinds."""
    chosen = []
    for size, spans in _candidates(text):
        ending: list[list] = [[] for _ in range(size + 1)]
        for i, j, a, b, f in spans:
            score, kind = max((sum(weights.get((k, x), 0.0) for x in f), k) for k in KINDS)
            if score > 0:
                ending[j].append((score, i, a, b, kind))
        best, last = [0.0] * (size + 1), [None] * (size + 1)
        for j in range(1, size + 1):
            best[j] = best[j - 1]
            for s in ending[j]:
                if best[s[1]] + s[0] > best[j]:
                    best[j], last[j] = best[s[1]] + s[0], s
        j = size
        while j:
            if last[j]:
                chosen.append(last[j][2:])
                j = last[j][1]
            else:
                j -= 1
    return sorted(chosen)


def all_spans(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, usual): all spans in usual form, and the model's where those leave room."""
    if not _TELLING.search(text):
        return []
    usual = usual_spans(text)
    starts, reach, more = [a for a, _, _ in usual], [0], []
    for _, end, _ in usual:
        reach.append(max(reach[-1], end))
    for start, end, kind in model_spans(text, weights):
        # How far the usual spans reach that begin before this one ends.
        if reach[bisect_left(starts, end)] <= start:
            more.append((start, end, kind, False))
    return sorted([(*s, True) for s in usual] + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("usual", pa.bool_())]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its spans of personal data: doc_id, spans (start, end, kind, usual).

    Offsets count code points, ends are exclusive. ``usual`` marks spans in usual form. Null
    and empty texts have no spans; repeated rows are returned as often as they occur.
    """
    weights = trained_weights()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind", "usual"), s)) for s in all_spans(t.as_py() or "", weights)] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(
        find, "doc_id long, spans array<struct<start:int,end:int,kind:string,usual:boolean>>"
    )


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the whole documents table: counts and a digest of the usual forms, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    usual = F.filter("spans", lambda s: s["usual"])
    number = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(line(usual), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"),
    )
