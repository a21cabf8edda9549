"""Replace personal data in texts by keyed surrogates of the same kind.

An entity's surrogate keeps its format: digits stay digits, capitals capitals, letters
stay in their script, card numbers keep a valid check digit. Names keep their pattern of
vowels and consonants and their last letter, and so their gender where the ending shows
it. The surrogate is a keyed permutation of all values of that format. Equal entities
therefore get equal surrogates in every document, different entities different ones,
and none is left as it was; no table of entities has to be kept or joined.

Names are known by a title or a common given name before them. Each further mention of
their parts in the same text is replaced too, so that it still refers to the same person.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import bound_batches, map_rows, worker_cache

DIGITS, HEX = "0123456789", "0123456789abcdef"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Vowels and consonants of each script that names are kept in.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Kinds of entities in the order in which they are looked for; the group ``value`` is replaced.
PATTERNS = {
    "secret": r"\b(?:password|passwd|secret|token|api_key)\s*[=:]\s*[\"']?(?P<value>[\w+/.-]{8,})",
    "key": r"\b(?P<value>AKIA[0-9A-Z]{12,20})\b",
    "email": r"(?<![\w.+-])(?P<value>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "ip": rf"(?<![\w.])(?<!(?i:version|release) )(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?![\w]|\.\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?P<value>\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4})(?!\w)",
    "international_phone": r"(?<![\w.])\+\d{1,3}(?P<value>(?:[ .-]?\(?\d{2,5}\)?){2,5})(?!\w)",
    "card": r"(?<![\w.])(?P<value>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "social_security": r"(?<![\w-])(?P<value>\d{3}-\d{2}-\d{4})(?![\w-])",
    "bank_account": r"\b(?P<value>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "name": r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora|Señor|Господин|Госпожа|Κύριος|Κυρία)\.? "
            r"(?P<value>[^\W\d_a-zа-яα-ω][^\W\d_]+(?: [^\W\d_a-zа-яα-ω][^\W\d_]+)?)",
}
# Given names that mark the capitalised word after them as a surname; none is also a common word or place.
GIVEN_NAMES = frozenset("""
    Adam Ahmed Alan Alexander Ali Alice Amanda Amy Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos
    Carol Catherine Charles Christian Christine Christopher Claudia Daniel David Deborah Dennis Donald Donna Dorothy Edward Elena Elizabeth
    Emily Emma Eric Fatima Francesco Frank Gary George Giovanni Giulia Gregory Hannah Hans Heather Helen Henry Ingrid Isabel Jacob James Jane
    Janet Jason Jean Jeffrey Jennifer Jessica Joan John Jonathan Jose José Joseph Joshua Juan Julia Julie Karen Karl Katharina Kathleen Kenneth
    Kevin Klaus Larry Laura Lisa Luis Marco Margaret Maria María Marie Martin Mary Matthew Michael Michelle Mohammed Monika Nancy Nicholas
    Nicole Olga Pamela Patricia Patrick Paul Pedro Peter Philip Pierre Rachel Raymond Rebecca Richard Robert Ronald Ruth Samuel Sandra Sarah
    Scott Sharon Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula Walter William Wolfgang
    Александр Алексей Анна Андрей Борис Владимир Дмитрий Екатерина Елена Иван Ирина Мария Михаил Наталья Николай Ольга Павел Сергей Татьяна Юрий
    Αλέξανδρος Άννα Γιώργος Γιάννης Δημήτρης Ελένη Κώστας Κατερίνα Μαρία Νίκος Παναγιώτης Σοφία
""".split())
# Words that make a place or a thing of the given name before them.
NOT_SURNAMES = frozenset("""
    Airport Avenue Award Bay Beach Bridge Building Castle Cathedral Church City College County Creek Foundation Harbor Harbour Highway Hospital
    Hotel Institute Island Islands Jacket Lake Library Museum Palace Prize River Road School Square Station Street Theatre Tower University
""".split())
_CAPITALISED = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
_FULL_NAME = re.compile(rf"\b(?P<given>{_CAPITALISED})(?=(?P<rest> (?:[^\W\d_]\. )?{_CAPITALISED}))")
# A text without any of these holds no entity of the kind.
HINTS = {"email": "@", "key": "AKIA", "international_phone": "+"}
_COMPILED = {kind: re.compile(p, re.I if kind == "secret" else 0) for kind, p in PATTERNS.items()}
_DIGIT = re.compile(r"\d")
_DIGIT_KINDS = ("ip", "phone", "international_phone", "card", "social_security", "bank_account")
ROUNDS = 4


def passes_luhn(digits: str) -> bool:
    return (_luhn_sum(digits[:-1]) + int(digits[-1])) % 10 == 0


def _luhn_sum(digits: str) -> int:
    """The check sum of a number without its check digit."""
    return sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))


class Surrogates:
    """Keyed permutations of the values of each kind and format."""

    def __init__(self, key: bytes):
        self._key = key
        self._made: dict[tuple[str, str], str] = {}

    def of(self, kind: str, value: str) -> str:
        """The surrogate of an entity; never the entity itself."""
        known = self._made.get((kind, value))
        if known is None:
            if len(self._made) > 100_000:
                self._made.clear()
            known = self._made[kind, value] = _MAKERS.get(kind, Surrogates._any)(self, kind, value)
        return known

    def _noise(self, tweak: str, step: int, value: int) -> int:
        return int.from_bytes(hmac.digest(self._key, f"{tweak}|{step}|{value}".encode(), "sha512"), "big")

    def _permute(self, symbols: list[int], sizes: list[int], tweak: str) -> list[int]:
        """A permutation without fixed points of all symbol lists with these alphabet sizes."""
        half = len(sizes) // 2
        left, right = _pack(symbols[:half], sizes[:half]), _pack(symbols[half:], sizes[half:])
        a, b = _pack([0] * half, sizes[:half], True), _pack([0] * (len(sizes) - half), sizes[half:], True)
        for step in range(ROUNDS):
            left = (left + self._noise(tweak, 2 * step, right)) % a
            right = (right + self._noise(tweak, 2 * step + 1, left)) % b
        left, right = divmod((left * b + right + 1) % (a * b), b)  # the step that leaves nothing in place
        for step in reversed(range(ROUNDS)):
            right = (right - self._noise(tweak, 2 * step + 1, left)) % b
            left = (left - self._noise(tweak, 2 * step, right)) % a
        return _unpack(left, sizes[:half]) + _unpack(right, sizes[half:])

    def _letters(self, kind: str, value: str, alphabet: Callable[[int, str], str]) -> str:
        """Permute the characters that ``alphabet`` gives an alphabet for; others stay."""
        sets = [alphabet(k, c) for k, c in enumerate(value)]
        at = [k for k, s in enumerate(sets) if len(s) > 1]
        if not at:
            return value
        shape = "".join(s[:2] or c for s, c in zip(sets, value))
        new = self._permute([sets[k].index(value[k]) for k in at], [len(sets[k]) for k in at], f"{kind}|{shape}")
        out = list(value)
        for k, symbol in zip(at, new):
            out[k] = sets[k][symbol]
        return "".join(out)

    def _any(self, kind: str, value: str) -> str:
        is_hex = len(value) >= 8 and all(c in HEX for c in value)
        kept = 4 if kind == "key" else 2 if kind == "bank_account" else 0

        def alphabet(k: int, c: str) -> str:
            if k < kept:
                return ""
            return HEX if is_hex else next((s for s in (DIGITS, LOWER, LOWER.upper()) if c in s), "")

        return self._letters(kind, value, alphabet)

    def _email(self, kind: str, value: str) -> str:
        """The domain's ending stays."""
        end = value.rindex(".")
        return self._any(f"{kind}{value[end:]}", value[:end]) + value[end:]

    def _ip(self, kind: str, value: str) -> str:
        return ".".join(map(str, self._permute([int(x) for x in value.split(".")], [256] * 4, kind)))

    def _card(self, kind: str, value: str) -> str:
        """The first digit, which names the brand, stays, and the check digit is valid."""
        digits = re.sub(r"\D", "", value)
        new = digits[0] + self._letters(f"{kind}{digits[0]}", digits[1:-1], lambda k, c: DIGITS)
        new += str(-_luhn_sum(new) % 10)
        rest = iter(new)
        return "".join(next(rest) if c in DIGITS else c for c in value)

    def _name(self, kind: str, value: str) -> str:
        """Each word is replaced for itself, so a surname stays one with or without first name."""

        def word(w: str) -> str:
            def alphabet(k: int, c: str) -> str:
                if k == len(w) - 1:
                    return ""
                sets = (s for group in NAME_LETTERS for s in (group, group.upper()))
                return next((s for s in sets if c in s), "")

            return self._letters(kind, w, alphabet)

        return " ".join(map(word, value.split(" ")))


_MAKERS = {"email": Surrogates._email, "ip": Surrogates._ip, "card": Surrogates._card, "name": Surrogates._name}


def _pack(symbols: list[int], sizes: list[int], count: bool = False) -> int:
    """A mixed-radix number from its digits, or how many such numbers there are."""
    total = 1 if count else 0
    for symbol, size in zip(symbols, sizes):
        total = total * size + symbol
    return total


def _unpack(value: int, sizes: list[int]) -> list[int]:
    out = []
    for size in reversed(sizes):
        value, symbol = divmod(value, size)
        out.append(symbol)
    return out[::-1]


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all entities in a text, in order and without overlaps."""
    found: list[tuple[int, int, str]] = []
    has_digit = _DIGIT.search(text) is not None
    for kind, pattern in _COMPILED.items():
        if HINTS.get(kind, "") not in text or (kind in _DIGIT_KINDS and not has_digit):
            continue
        for m in pattern.finditer(text):
            if kind == "card" and not passes_luhn(re.sub(r"\D", "", m["value"])):
                continue
            _add(found, *m.span("value"), kind)
    for m in _FULL_NAME.finditer(text):
        if m["given"] in GIVEN_NAMES and m["rest"].split()[-1] not in NOT_SURNAMES:
            _add(found, m.start("given"), m.end("rest"), "name")
    parts = {w for a, b, kind in found if kind == "name" for w in text[a:b].split() if not w.endswith(".")}
    if parts:
        part = "|".join(map(re.escape, sorted(parts, key=len, reverse=True)))
        for m in re.finditer(rf"\b(?:{part})(?: (?:{part}))*\b", text):
            _add(found, *m.span(), "name")
    return found


def _add(found: list[tuple[int, int, str]], start: int, end: int, kind: str) -> None:
    """Put an entity in its place in order, unless it overlaps one that was found before."""
    at = bisect(found, (start, end, kind))
    if (at == 0 or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
        found.insert(at, (start, end, kind))


def replace_entities(text: str | None, surrogates: Surrogates) -> tuple[str | None, list[str]]:
    """The text with surrogates, and the kinds of the entities replaced."""
    if not text:
        return text, []
    out, at, kinds = [], 0, []
    for start, end, kind in find_entities(text):
        out += [text[at:start], surrogates.of(kind, text[start:end])]
        at = end
        kinds.append(kind)
    return "".join([*out, text[at:]]), kinds


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, kinds) for every row, with personal data and secrets replaced.

    ``kinds`` lists the kind of each entity in text order. Texts without any, null and
    empty ones included, stay as they are. The same ``key`` gives the same surrogates.
    """
    surrogates: list[Surrogates] = []

    def replace(rows: dict[str, list]) -> dict[str, list]:
        if not surrogates:
            worker_cache("surrogates")  # frees what earlier work kept
            surrogates.append(Surrogates(key.encode()))
        done = [replace_entities(t, surrogates[0]) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "text": [t for t, _ in done], "kinds": [k for _, k in done]}

    return map_rows(docs.select("doc_id", "text"), replace, "doc_id long, text string, kinds array<string>")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced, and ``n_chars`` with it where there is one."""
    surrogates: list[Surrogates] = []

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        if not surrogates:
            worker_cache("surrogates")  # frees what earlier work kept
            surrogates.append(Surrogates(key.encode()))
        return pa.array([replace_entities(t, surrogates[0])[0] for t in texts.to_pylist()], pa.string())

    bound_batches(docs.sparkSession)
    done = docs.withColumn("text", replace("text"))
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
