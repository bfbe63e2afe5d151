"""Personal data by anchor expansion.

One automaton finds the few characters and words that personal data cannot do
without: at-signs, plus signs, digits, schemes and identifier cues. A parser for
each kind starts at its anchor, finds the boundaries and validates what is
between them, so text without anchors is passed over once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.words import only, text_slices

BASE_KINDS = ("email", "ip", "card", "phone")
# Found by schemes and cues: links that carry a name, labelled numbers and credentials.
KINDS = (*BASE_KINDS, "link", "account", "secret")

SCHEMES = ("mailto:", "tel:", "sip:", "http://", "https://", "ftp://")

# What follows each cue, in the form that such numbers have.
IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
BANK = IBAN + r"|(?!(?:19|20)[0-9]{2}-(?:19|20)[0-9]{2}\b)[0-9](?:[ -]?[0-9]){6,16}"
SOCIAL = r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"
NUMBERS = {
    **dict.fromkeys(("iban", "account", "konto", "compte", "cuenta"), BANK),
    "passport": r"[A-Z]{0,2}[0-9]{6,9}",
    "ssn": SOCIAL,
    "social security": SOCIAL,
    "tax id": rf"[0-9]{{2}}-?[0-9]{{7,11}}|{SOCIAL}",
}
SECRETS = ("token", "secret", "password", "passwd", "api key", "api_key", "apikey", "access key", "access_key")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").match
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)").match
CARD = re.compile(r"[0-9]([ -]?[0-9])+").match
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
# A link names a person if it is addressed to one or holds a user and password.
LINK = re.compile(r"(?:mailto|tel|sip):[^\s<>\"']{3,}|(?:https?|ftp)://[^\s/@:<>\"']+:[^\s/@<>\"']+@[^\s<>\"']+").match
# A cue is linked to its number by a few words and signs.
LABELLED = {
    cue: re.compile(
        r"(?:[ \t]{0,2}(?i:no|nr|number|nummer|id)\b\.?)?[ \t]{0,2}[:#=]?[ \t]{0,2}" + f"({number})(?![A-Za-z0-9])"
    ).match
    for cue, number in NUMBERS.items()
}
# A credential is set to a long value with a digit in it.
SECRET = re.compile(r"[\"']?[ \t]{0,2}[:=][ \t]{0,2}[\"']?((?=[A-Za-z_+/=.~-]*[0-9])[A-Za-z0-9_+/=.~-]{12,})").match

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban(text: str) -> bool:
    """Whether an international account number's check digits are right."""
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name in ("@", "+", *"0123456789"):
        found.add_word(name, ("d" if name.isdigit() else name, 1))
    for name in SCHEMES:
        found.add_word(name, (":", len(name)))
    for name in (*NUMBERS, *SECRETS):
        found.add_word(name, (name, len(name)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """Start, kind (a place in ``KINDS``) and end of all personal data, in order.

    A kind's spans don't overlap. A candidate that fails its check is passed over
    whole, and the search goes on behind it."""
    spans: list[Span] = []
    after = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    lower = text.lower()
    if len(lower) != len(text):  # some letters become two, which would move all places
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    for last, (anchor, size) in anchors().iter(lower):
        start = last + 1 - size
        if anchor == "d":
            if start >= after["ip"]:
                if m := IP(text, start):
                    after["ip"] = m.end()
                    if all(len(x) <= 3 and int(x or 0) <= 255 for x in map(_unpadded, m[0].split("."))):
                        spans.append((start, 1, m.end()))
                else:
                    after["ip"] = _digits_end(text, start)
            if start >= after["card"] and (m := CARD(text, start)):
                after["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((start, 2, m.end()))
        elif anchor == "@":
            left = start
            while left > after["email"] and text[left - 1] in LOCAL:
                left -= 1
            if left < start and (m := DOMAIN(text, start + 1)):
                after["email"] = m.end()
                spans.append((left, 0, m.end()))
        elif anchor == "+":
            if start >= after["phone"] and (m := PHONE(text, start)):
                after["phone"] = m.end()
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((start, 3, m.end()))
        elif anchor == ":":
            if start >= after["link"] and (m := LINK(text, start)):
                after["link"] = m.end()
                spans.append((start, 4, m.end()))
        elif start and text[start - 1].isalnum():
            continue
        elif anchor in SECRETS:
            if start >= after["secret"] and (m := SECRET(text, last + 1)):
                after["secret"] = m.end()
                spans.append((m.start(1), 6, m.end()))
        elif start >= after["account"] and (m := LABELLED[anchor](text, last + 1)):
            after["account"] = m.end()
            number = m[1].replace(" ", "")
            if not number[:2].isalpha() or not number[2:4].isdigit() or len(number) < 15 or iban(number):
                spans.append((m.start(1), 5, m.end()))
    return sorted(spans)


def _unpadded(digits: str) -> str:
    return digits.lstrip("0")


def _digits_end(text: str, start: int) -> int:
    while start < len(text) and "0" <= text[start] <= "9":
        start += 1
    return start


def _written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def redact(text: str | None, spans: list[Span] | None = None) -> str | None:
    """The text with each stretch of personal data replaced by its kind in
    brackets; where spans overlap, by the first one's kind."""
    if not text:
        return text
    parts, at = [], 0
    for start, kind, end in find_spans(text) if spans is None else spans:
        if start >= at:
            parts += text[at:start], f"[{KINDS[kind].upper()}]"
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every whole text, a row each.

    Columns: doc_id; n_email, n_ip, n_card, n_phone; base_sha256, the hash of
    those four kinds' spans as kind:start:end joined by commas, by start and then
    kind; spans, all spans written likewise, links, labelled account numbers and
    credentials included; n_found, how many these are. Places count characters, and
    ends are exclusive. A null or empty text has none: zeros, the hash of nothing, and
    an empty string.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [find_spans(text) if text else [] for text in batch["text"].to_pylist()]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            columns = {"doc_id": batch["doc_id"]}
            for k, kind in enumerate(BASE_KINDS):
                columns[f"n_{kind}"] = pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
            columns["base_sha256"] = [hashlib.sha256(_written(spans).encode()).hexdigest() for spans in base]
            columns["spans"] = [_written(spans) for spans in found]
            columns["n_found"] = pa.array(list(map(len, found)), pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    schema = f"doc_id long, {counts}, base_sha256 string, spans string, n_found long"
    return only(docs, "doc_id", "text").mapInArrow(find, schema)


def _map_text(work: Callable[[str | None], str | None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(list(map(work, batch["text"].to_pylist())), pa.string()))

    return run


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its
    kind in brackets. Texts without any, null ones included, stay as they are."""
    return docs.mapInArrow(_map_text(redact), docs.schema)
