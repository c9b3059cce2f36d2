"""Replace personal data in texts by surrogates of the same kind and form.

Found are e-mail addresses, IPv4 addresses, payment cards, telephone numbers and
names after a form of address.  A surrogate is drawn from a keyed hash of the
value, so the same person or number gets the same surrogate in every text, and
it keeps the value's form: separators and lengths stay, card numbers keep their
check digit, and names keep their script and the gender that the form of
address tells.

Different values must not meet in one surrogate, and no surrogate may be a
value that occurs.  All distinct values are checked for that with joins, and
those that clash draw again until none does.  Names and e-mail addresses get
longer surrogates then, so that there are always more of these than values;
numbers that are nearly used up trade places in a secret order.
Only values that drew more than once have to be looked up when texts are
rewritten.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.staging import Stage

EMAIL, ADDRESS, CARD, PHONE, NAME = "email", "ip", "card", "phone", "name"

# The two sides of the @ in an e-mail address, the first one backwards.
_LOCAL, _DOMAIN = re.compile(r"[\w.+%-]+"), re.compile(r"[\w-]+(?:\.[\w-]+)+")
_ADDRESS = r"(?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"
_CARD = r"(?<![\d])(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\d)"
_PHONE = r"(?<![\d\w])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
_NUMBER = re.compile("|".join((_ADDRESS, _CARD, _PHONE)), re.ASCII)
# Forms of address, and the gender they tell.
ADDRESS_FORMS = {
    "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Госпожа": "f",
}
# Lower-case words within names, and those that only follow another such word: alone, they mostly go on with the sentence.
PARTICLES = {"af", "al", "av", "bin", "da", "de", "del", "della", "di", "dos", "du", "ibn", "ten", "ter", "van", "von", "y"}
LATER_PARTICLES = {"dem", "den", "der", "la", "las", "le", "los", "und", "zu"}
TITLES = {"Dr", "Prof", "St"}
# A name is only looked at, so that a form of address within reach of it is found too.
_NAMED = re.compile(
    rf"\b({'|'.join(sorted(ADDRESS_FORMS, key=len, reverse=True))})\.? "
    rf"(?=((?:(?:(?:{'|'.join(sorted(TITLES))}|[^\W\d_])\.|(?:[^\W\d_]['’])?[^\W\d_]+)[ -]?){{1,9}}))")
# What a part of a name can be: a word, also with a letter and an apostrophe before it.
_WORDS = re.compile(r"\w+"), re.compile(r"\b\w['’]\w+")
# Capital parts of a name.
MOST_PARTS = 3
# Digits at the end of a telephone number that are replaced.
PHONE_DIGITS = 10
# Share of all numbers of a form from which on free ones are not drawn by chance, and the mark of such values.
CROWDED = 0.25
FULL_POOL = -1
# Consonants and vowels of surrogate names, and the ending by gender.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"m": "on", "f": "ia"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": "ов", "f": "ова"}),
}


def _parts_of(name: str) -> list[str]:
    """The parts of the name that ``name`` begins with, without particles, titles and initials."""
    parts, articles, after_particle = [], [], False
    for part in re.split(r"[ -]", name):
        if part in PARTICLES or after_particle and part in LATER_PARTICLES:
            after_particle = True
            continue
        after_particle = False
        if part.endswith(".") or part in TITLES:
            continue
        part = re.sub("^[dl]['’]", "", part)
        if not part[:1].isupper() or part in ADDRESS_FORMS or len(parts) == MOST_PARTS:  # the name has ended
            break
        if len(part) == 2 and part.lower() in PARTICLES | LATER_PARTICLES:
            articles.append(part)
        elif len(part) > 1:
            parts.append(part)
    return parts or articles  # "Le Pen" is found by "Pen", and "Le" alone is a name


def _name_parts(text: str) -> dict[str, str]:
    """Parts of the names in a text, with their genders."""
    parts: dict[str, str] = {}
    for m in _NAMED.finditer(text):
        for part in _parts_of(m[2]):
            parts.setdefault(part, ADDRESS_FORMS[m[1]])
    return parts


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address; a side of an ``@`` is read once, so long runs of letters take no longer."""
    reach, at = 0, text.find("@")
    while at >= 0:
        local, domain = _LOCAL.match(text[reach:at][::-1]), _DOMAIN.match(text, at + 1)
        reach = at + 1
        if local and domain:
            reach = domain.end()
            yield at - local.end(), reach
        at = text.find("@", reach)


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of all entities in order, without overlaps.

    ``value`` is what tells entities apart: lower-case e-mail addresses, bare
    digits of numbers, and a name's gender and letters.  A name found once is
    found wherever it stands alone in the text.
    """
    found = [(start, end, EMAIL, text[start:end].lower()) for start, end in _emails(text)]
    for m in _NUMBER.finditer(text):
        value = m[0] if m.lastgroup == ADDRESS else re.sub(r"\D", "", m[0])
        found.append((m.start(), m.end(), m.lastgroup, value))
    if any(form in text for form in ADDRESS_FORMS) and (parts := _name_parts(text)):
        found += [(m.start(), m.end(), NAME, f"{parts[m[0]]}:{m[0]}") for word in _WORDS for m in word.finditer(text) if m[0] in parts]
    out, reach = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= reach:
            out.append(entity)
            reach = entity[1]
    return out


class _Draws:
    """An endless row of numbers that the key, the value and the attempt fix."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self._seed, self._key, self._count, self._left = f"{kind}\0{value}\0{attempt}".encode(), key, 0, 0
        self._refill()

    def _refill(self) -> None:
        self._left = int.from_bytes(hmac.digest(self._key, self._seed + self._count.to_bytes(4, "big"), "sha256"), "big") | 1 << 256
        self._count += 1

    def below(self, n: int) -> int:
        if self._left < 1 << 64:
            self._refill()
        self._left, drawn = divmod(self._left, n)
        return drawn


def _check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` a valid card number."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _next_number(key: bytes, pool: str, number: int, size: int) -> int:
    """The number after ``number`` on a circle through all numbers below ``size``, in an order that the key fixes.

    So no two numbers have the same next one, and none is its own.
    """
    half = (size.bit_length() + 1) // 2
    mixed = lambda step, part: int.from_bytes(hmac.digest(key, f"{pool}\0{step}\0{part}".encode(), "sha256")[:8], "big") % (1 << half)

    def place(n: int) -> int:
        left, right = n >> half, n % (1 << half)
        for step in range(6):
            left, right = right, left ^ mixed(step, right)
        return left << half | right

    def number_at(n: int) -> int:
        left, right = n >> half, n % (1 << half)
        for step in reversed(range(6)):
            left, right = right ^ mixed(step, left), left
        return left << half | right

    def within(step, n: int) -> int:
        n = step(n)
        while n >= size:
            n = step(n)
        return n

    return within(number_at, (within(place, number) + 1) % size)


def _from_full_pool(key: bytes, kind: str, value: str) -> str:
    """Surrogate of an address or telephone number among nearly all numbers of its form."""
    if kind == ADDRESS:
        first, *rest = map(int, value.split("."))
        n = _next_number(key, f"{kind}{first}", int.from_bytes(bytes(rest), "big"), 1 << 24)
        return ".".join(map(str, (first, *n.to_bytes(3, "big"))))
    keep = max(len(value) - PHONE_DIGITS, 0)
    size = len(value) - keep
    return value[:keep] + str(_next_number(key, f"{kind}{value[:keep]}/{size}", int(value[keep:]), 10 ** size)).zfill(size)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Replacement value for an entity's ``value``, of the same kind."""
    if attempt == FULL_POOL:
        return _from_full_pool(key, kind, value)
    draw = _Draws(key, kind, value, attempt).below
    if kind == ADDRESS:
        first, other = value.split(".")[0], 11 + draw(211)
        return ".".join([first if first in ("10", "127") else str(other + (other >= 127)), *(str(draw(256)) for _ in range(2)), str(1 + draw(254))])
    if kind == CARD:
        digits = value[0] + "".join(str(draw(10)) for _ in value[1:-1])
        return digits + (_check_digit(digits) if _check_digit(value[:-1]) == value[-1] else str(draw(10)))
    if kind == PHONE:
        keep = max(len(value) - PHONE_DIGITS, 0)
        return value[:keep] + "".join(str(draw(9) + 1 if k == 0 else draw(10)) for k in range(len(value) - keep))
    if kind == EMAIL:
        local, domain = value.rsplit("@", 1)
        host, top = domain.rsplit(".", 1)
        swap = lambda part: "".join(str(draw(10)) if c.isdigit() else chr(97 + draw(26)) if c.isalpha() else c for c in part)
        longer = "".join(chr(97 + draw(26)) for _ in range(attempt // 4))  # most find a free one of their own length
        return f"{swap(local)}{longer}@{swap(host)}.{top}"
    gender, name = value.split(":", 1)
    consonants, vowels, endings = SCRIPTS["cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "latin"]
    syllables = "".join(consonants[draw(len(consonants))] + vowels[draw(len(vowels))] for _ in range(max(2, len(name) // 2 - 1) + attempt))
    last = syllables[:-1] + endings[gender]
    return f"{gender}:{last.capitalize()}"


def written_like(kind: str, original: str, value: str) -> str:
    """A surrogate ``value`` in the form in which ``original`` is written."""
    if kind == NAME:
        name = value.split(":", 1)[1]
        return name.upper() if original.isupper() else name
    if kind in (CARD, PHONE):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    return value


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(k, kind, value) for k, text in enumerate(batch["text"].to_pylist())
                for kind, value in {e[2:] for e in find_entities(text or "")}]
        row, kind, value = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row, pa.int64())), pa.array(kind, pa.string()),
                                          pa.array(value, pa.string())], ["id", "kind", "value"])


def _draw(key: bytes):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, values, attempts = (batch[c].to_pylist() for c in ("kind", "value", "attempt"))
            drawn = [surrogate(key, *entity) for entity in zip(kinds, values, attempts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], [*batch.schema.names, "drawn"])
    return draw


def _first_attempts(values: DataFrame) -> DataFrame:
    """``kind, value, attempt`` with attempt 0, or ``FULL_POOL`` where the values take up much of all numbers of their form."""
    octet, digits = F.substring_index("value", ".", 1), F.length("value")
    alone = octet.isin("10", "127")
    keep = F.greatest(digits - PHONE_DIGITS, F.lit(0))
    pools = values.select(
        "kind", "value", F.when(F.col("kind") == ADDRESS, F.when(alone, octet).otherwise(""))
        .when(F.col("kind") == PHONE, F.concat_ws("/", F.left("value", keep), digits)).alias("pool"),
        F.when(F.col("kind") == ADDRESS, F.when(alone, 2.0 ** 24).otherwise(211 * 2.0 ** 24))
        .otherwise(0.9 * F.pow(F.lit(10.0), digits - keep)).alias("size"))
    crowded = (pools.where("pool is not null").groupBy("kind", "pool").agg(F.count("*").alias("n"), F.max("size").alias("size"))
               .where(F.col("n") >= CROWDED * F.col("size")).select("kind", "pool", F.lit(FULL_POOL).alias("attempt")))
    return pools.join(crowded, ["kind", "pool"], "left").select("kind", "value", F.coalesce("attempt", F.lit(0)).alias("attempt"))


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt, drawn`` for distinct ``kind, value``, with no ``drawn`` twice or among the values.

    Where a quarter of all addresses or telephone numbers of a form occur, each
    gets the next one in a secret order instead: none twice and none its own,
    but it can be another real value.
    """
    rounds = Stage(values.sparkSession, "surrogates")
    schema = "kind string, value string, attempt int, drawn string"
    assigned = rounds.write(_first_attempts(values).mapInArrow(_draw(key), schema), keep=2)
    taken = values.select("kind", F.col("value").alias("drawn"), F.lit(True).alias("_real"))
    while True:
        owners = assigned.groupBy("kind", "drawn").agg(F.min("value").alias("_owner"))
        judged = assigned.join(owners, ["kind", "drawn"]).join(taken, ["kind", "drawn"], "left").withColumn(
            "_again", (F.col("attempt") != FULL_POOL) & ((F.col("value") != F.col("_owner")) | F.coalesce("_real", F.lit(False))))
        clashing = judged.where("_again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if clashing.isEmpty():
            return assigned
        settled = judged.where("not _again").select("kind", "value", "attempt", "drawn")
        assigned = rounds.write(settled.unionByName(clashing.mapInArrow(_draw(key), schema)), keep=2)


def _rewrite(key: bytes):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, again in zip(batch["text"].to_pylist(), batch["again"].to_pylist()):
                attempts = dict(again or ())
                pieces, at, n = [], 0, 0
                for start, end, kind, value in find_entities(text or ""):
                    drawn = surrogate(key, kind, value, attempts.get(f"{kind}\0{value}", 0))
                    pieces += [text[at:start], written_like(kind, text[start:end], drawn)]
                    at, n = end, n + 1
                texts.append(text if text is None else "".join([*pieces, text[at:]]))
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             ["id", "text", "n_replaced"])
    return rewrite


def replace_personal_data(docs: DataFrame, key: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, text, n_replaced`` for each row of ``docs``, with surrogates for all personal data.

    Without the ``key`` surrogates cannot be traced back.  A null text stays null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    entities = Stage(spark, "entities").write(texts.mapInArrow(_extract, f"id {id_type}, kind string, value string"))
    drawn = distinct_surrogates(entities.select("kind", "value").distinct(), key)
    again = entities.join(drawn.where("attempt != 0"), ["kind", "value"]).select(
        F.col("id").alias("_id"), F.concat_ws("\0", "kind", "value").alias("k"), "attempt").distinct()
    again = Stage(spark, "redrawn").write(again.groupBy("_id").agg(F.map_from_entries(
        F.collect_list(F.struct("k", "attempt"))).alias("again")))
    return (texts.join(again, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "again")
            .mapInArrow(_rewrite(key), f"id {id_type}, text string, n_replaced bigint"))
