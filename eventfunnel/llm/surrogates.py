"""Personal data replaced by keyed surrogates of the same kind."""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import texts, written

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"[\w.+-]*\w@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}"
             r"|\d{3}[-.]\d{3}[-.]\d{4})(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "number": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
}
# Small letters only where a language writes its titles so.
TITLES = """Mr Mrs Ms Miss Mx Mister Dr Prof Professor Doctor Sir Lady Rev Herr Herrn Frau Fräulein Doktor Señor Señora
Señorita Sr Sra Srta Dra Don Doña Doctora Profesor Profesora señor señora señorita sr sra srta doña doctor doctora
profesor profesora Monsieur Madame Mademoiselle Mme Mlle Docteur Professeur monsieur madame mademoiselle docteur
professeur Господин Госпожа Доктор Профессор господин госпожа доктор профессор г-н г-жа Г-н Г-жа""".split()
GIVEN = {
    "m": ("James John Robert Michael William David Thomas Paul Mark Peter Hans Klaus Jürgen Stefan Carlos José Juan "
          "Luis Miguel Jean Pierre Michel Philippe Louis".split(), "Иван Пётр Сергей Андрей Михаил Николай Олег".split()),
    "f": ("Mary Linda Susan Karen Nancy Lisa Anna Emma Laura Julia Petra Sabine Ursula Monika María Carmen Ana Lucía "
          "Elena Marie Claire Sophie Camille Isabelle".split(), "Анна Мария Елена Ольга Наталья Ирина Татьяна".split()),
}
# Letters are exchanged only within a group, which keeps script, case and the look of a word.
GROUPS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß", "аеёиоуыэюя",
          "бвгджзйклмнпрстфхцчшщ", "ь", "ъ"]
_GROUP = {c: g for g in [*GROUPS, *[x.upper() for x in GROUPS[1:4]], "ÇÑ", *[x.upper() for x in GROUPS[5:]]] for c in g}
_LISTED = {n for lists in GIVEN.values() for names in lists for n in names}
_ANY_TITLE, _ANY_GIVEN = "|".join(TITLES), "|".join(sorted(_LISTED))
_WORD = r"(?:[^\W\d_]['’])?[^\W\d_]+(?:-[^\W\d_]+)*"
_PART = rf"(?:[^\W\d_]\.|{_WORD})"
# What follows a title, or starts with a listed given name; the words are only looked at, so that names may follow closely.
_NAMED = re.compile(rf"(?<![\w-])(?:(?P<title>(?:(?:{_ANY_TITLE})\.?[ \xa0]|(?:Dr|Prof)\.)+)|(?=(?:{_ANY_GIVEN})[ \xa0-]))"
                    rf"(?=(?P<name>{_PART}(?:[ \xa0]{_PART}){{0,5}}))")
PARTICLES = set("von van der den de del la las los di da dos du le zu y e".split())
_FIND = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
# One fast scan by Arrow passes every text in which ``entities`` can find something.  Arrow knows ``\d`` and ``\b`` for
# ASCII only, so digits are named by their Unicode class and titles may stand inside words.
WORTH_A_LOOK = rf"@|\p{{Nd}}[ .-]?\p{{Nd}}|(?:{_ANY_TITLE})(?:\.|\.?[ \x{{A0}}])|(?:{_ANY_GIVEN})[ \x{{A0}}-]"


# So many surrogates of an entity's own format, or from its list of names, are tried before longer ones.
PLAIN_ATTEMPTS = 3
MOST_ATTEMPTS = 200


@cache
def _group(c: str) -> str | None:
    """The characters that may stand for ``c``; None if it is neither a letter nor a digit."""
    if c in _GROUP or not (c.isalpha() or c.isdecimal()):
        return _GROUP.get(c)

    def look(x: str) -> tuple[str, str]:
        return unicodedata.category(x), unicodedata.name(x, "").partition(" ")[0]

    near = map(chr, range(ord(c) & ~255, (ord(c) | 255) + 1))
    return "".join(x for x in near if x not in _GROUP and look(x) == look(c))


def _permuted(key: bytes, tweak: str, value: int, size: int) -> int:
    """A keyed permutation of the integers below ``size``: a Feistel network, walked until it lands in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        a, b = value >> half, value & mask
        for i in range(8):
            mac = hmac.digest(key, f"{tweak}|{size}|{i}|{b}".encode(), "sha256")
            a, b = b, a ^ int.from_bytes(mac, "big") & mask
        value = a << half | b
        if value < size:
            return value


def _exchanged(key: bytes, tweak: str, text: str, keep: Callable[[str], object] = lambda t: None) -> str:
    """The text with its letters and digits permuted as a whole, each within its group.

    Distinct texts of one format stay distinct.  ``keep`` names a property, such as a valid
    check digit, that the result shares with the text.
    """
    groups = [_group(c) for c in text]
    sizes = [len(g) if g else 1 for g in groups]
    weight = [1, *accumulate(sizes, mul)]
    shape = "".join(g[0] if g else c for g, c in zip(groups, text))
    value = sum(g.index(c) * w for g, c, w in zip(groups, text, weight) if g)
    while True:
        value = _permuted(key, f"{tweak}|{shape}", value, weight[-1])
        out = "".join(g[value // w % s] if g else c for g, c, w, s in zip(groups, text, weight, sizes))
        if keep(out) == keep(text):
            return out


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def _longer(text: str, attempt: int) -> str:
    """The text with letters of its own kind added for late attempts, so that there are ever more surrogates."""
    letter = next((c for c in reversed(text) if c.isalpha() and len(_group(c)) > 1), "a")
    return text + letter * (attempt + 1 - PLAIN_ATTEMPTS)


def _given_name(key: bytes, tweak: str, entity: str, attempt: int) -> str | None:
    """Another given name of the same gender and script, from the list or, for late attempts, made up."""
    for gender, lists in GIVEN.items():
        for names in lists:
            if entity in names:
                at = names.index(entity)
                if attempt < PLAIN_ATTEMPTS:
                    return names[_permuted(key, tweak, at, len(names))]
                vowels, consonants = GROUPS[1:3] if names[0].isascii() else GROUPS[5:7]
                first = consonants[at // len(vowels)].upper() + vowels[at % len(vowels)] + consonants[0]
                made = _exchanged(key, tweak, first + (vowels[0] + consonants[0]) * (attempt + 1 - PLAIN_ATTEMPTS))
                return made + vowels[0] * (gender == "f")
    return None


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of an entity; another one for every attempt."""
    tweak = f"{kind}|{attempt}"
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, entity.split("."))), "big")
        return ".".join(map(str, _permuted(key, tweak, value, 1 << 32).to_bytes(4, "big")))
    if kind == "email":
        local, _, domain = entity.partition("@")
        *labels, top = domain.split(".")
        # labels alone, so that addresses of one domain stay together
        return ".".join([_exchanged(key, tweak, _longer(local, attempt)) + "@" + _exchanged(key, "label", labels[0]),
                         *[_exchanged(key, "label", x) for x in labels[1:]], top])
    if kind == "name":
        return _given_name(key, tweak, entity, attempt) or _exchanged(key, tweak, _longer(entity, attempt))
    return _exchanged(key, tweak, entity, _luhn if kind == "number" else lambda t: None)


def _name_words(m: re.Match) -> list[str]:
    """The words of a person's name in a match of ``_NAMED``: given names and at most two others."""
    words, others = [], 0
    for w in re.split("[ \xa0]", m["name"]):
        if w in PARTICLES or w.endswith(".") and w[0].isupper():
            continue
        others += w not in _LISTED
        if not w[0].isupper() and w[1:2] not in ("'", "’") or len(w) == 1 and w.isascii() or others > 2:
            break
        words.append(w)
    return words if m["title"] or len(words) > 1 else []


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, entity)`` of the personal data in a text, without overlaps.

    The words of a name are entities of their own.  A name is known by the title before it, or
    by a listed given name with a capitalised word after it, and then found again wherever the
    text repeats one of its words.
    """
    found = [(m.start(), m.end(), m.lastgroup, m[0].lower() if m.lastgroup == "email" else m[0])
             for m in _FIND.finditer(text)]
    names = {w for m in _NAMED.finditer(text) for w in _name_words(m)}
    if names:
        pattern = rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)"
        found += [(m.start(), m.end(), "name", m[0]) for m in re.finditer(pattern, text)]
    out, at = [], 0
    for f in sorted(found):
        if f[0] >= at:
            out.append(f)
            at = f[1]
    return out


def _occurrences(data: DataFrame) -> DataFrame:
    """Every distinct entity of every text, by a hash of the text."""
    names = ["text_key", "kind", "entity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            worth = pc.match_substring_regex(b.column(1), WORTH_A_LOOK).to_pylist()
            rows = [(k, *e) for k, t, w in zip(b.column(0).to_pylist(), b.column(1), worth) if w
                    for e in {e[2:] for e in entities(t.as_py())}]
            cols = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                cols, (pa.int64(), pa.string(), pa.string()))], names=names)

    return data.select("text_key", "text").mapInArrow(run, "text_key long, kind string, entity string")


def _replaced(key: bytes, known: DataFrame) -> DataFrame:
    """``kind, entity, attempt`` with the surrogate of that attempt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [surrogate(key, *r) for r in zip(*[c.to_pylist() for c in b.columns])]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.string())],
                                             names=["kind", "entity", "attempt", "surrogate"])

    return known.select("kind", "entity", "attempt").mapInArrow(
        run, "kind string, entity string, attempt int, surrogate string")


def _second_choices(key: bytes, known: DataFrame) -> DataFrame:
    """Entities whose first surrogate is taken, with one that is free.

    A surrogate is taken if it is itself an entity of the corpus, or if an entity that comes
    earlier has it too.  Those entities try again until no clash is left.
    """
    now = written(_replaced(key, known.withColumn("attempt", F.lit(0))), "surrogates")
    real = known.select(F.col("entity").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    for _ in range(MOST_ATTEMPTS):
        owner = now.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "entity")).alias("owner"))
        judged = now.join(owner, "surrogate").join(real, "surrogate", "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.struct("attempt", "kind", "entity") != F.col("owner")))
        judged = written(judged.select("kind", "entity", "attempt", "surrogate", "clash"), "surrogates-judged")
        if judged.where("clash").isEmpty():
            return judged.where("attempt > 0").select("kind", "entity", "surrogate")
        again = judged.where("clash").withColumn("attempt", F.col("attempt") + 1)
        now = written(judged.where("not clash").select("kind", "entity", "attempt", "surrogate")
                      .union(_replaced(key, again)), "surrogates")
    raise ValueError("some entities have no free surrogate: the corpus holds nearly all there are of their format")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, account and insurance numbers, and people's names.

    Names are those after a title, and listed given names with a surname.

    Returns one row per input row: ``doc_id``, ``text`` with surrogates in place, and
    ``n_entities``.  An entity gets the same surrogate in every text under one key, distinct
    entities get distinct ones, and kind, script, case, punctuation, check digits and the
    gender of given names stay.  A null text stays null, and a text without personal data is
    returned as it is.  Other columns are not read.

    Surrogates come from keyed permutations, so tasks work them out alone.  The few that
    clash with the corpus are settled in a table of exceptions, which is joined to the texts.
    """
    data = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("text_key"))
    found = written(_occurrences(data.where("text is not null")), "entities")
    other = written(_second_choices(key, found.select("kind", "entity").distinct()), "second-surrogates")
    by_text = written(found.join(other, ["kind", "entity"]).groupBy("text_key").agg(F.map_from_entries(
        F.collect_set(F.struct(F.concat_ws("|", "kind", "entity"), "surrogate"))).alias("other")), "surrogates-by-text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            worth = pc.match_substring_regex(b.column(1), WORTH_A_LOOK).to_pylist()
            out, count = [], []
            for t, w, o in zip(b.column(1), worth, b.column(2).to_pylist()):
                text, spans, special = t.as_py(), [], dict(o or ())
                if w:
                    spans = entities(text)
                parts, at = [], 0
                for start, end, kind, entity in spans:
                    new = special.get(f"{kind}|{entity}") or surrogate(key, kind, entity)
                    parts += [text[at:start], new]
                    at = end
                out.append("".join([*parts, text[at:]]) if spans else text)
                count.append(len(spans))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, pa.string()), pa.array(count, pa.int32())],
                                             names=["doc_id", "text", "n_entities"])

    return data.join(by_text, "text_key", "left").select("doc_id", "text", "other").mapInArrow(
        run, "doc_id long, text string, n_entities int")
