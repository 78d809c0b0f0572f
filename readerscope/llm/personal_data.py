"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything is a column expression, so a scan of the documents is the whole job:
no shuffle, no Python. Positions count code points, ends are exclusive.

Kinds, in order: ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits that pass the Luhn
check), ``phone`` (a plus sign and 9 to 15 digits), ``iban`` (mod-97 check) and ``national_id`` (three, two
and four digits). The first four need no context. An account number or national id
counts if its score, which words before or after it raise, reaches ``MIN_SCORE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerscope.llm.streams import unused_name

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.8, "national_id": 0.4}
CONTEXT_BONUS = 0.3
CONTEXT_WORDS = {
    "email": "mail|contact|write|address",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|call|tel|mobile|fax|contact",
    "iban": "iban|bank|account|transfer",
    "national_id": "ssn|social|security|identity|passport|national",
}

# Marks that stand for one character each, so that positions don't move: a separator between two digits, a
# dot between two parts of a host name, and the two ends of a match.
_JOINT, _DOT, _OPEN, _CLOSE, _OTHER = "", "", "", "", ""
_LOCAL = f"[A-Za-z0-9._%+{_DOT}-]"
_EMAIL = f"(?:\\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_CARD = f"(?<![0-9{_JOINT}])[0-9](?:{_JOINT}?[0-9]){{11,18}}(?![0-9{_JOINT}])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Long texts are searched in sections of this many characters or a few more. They end behind a character that no pattern
# takes, or behind a blank that follows a small letter: a match with blanks has only digits, capitals and signs before them.
SECTION_CHARS = 4_000
_BREAK = r"(?:[^A-Za-z0-9._%+@ ()-]|(?<=[a-z]) )"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: an array of (start, kind_no, end, kind, score) in ``text``, by start and then kind.

    Null and empty texts have an empty array. Spans of different kinds may overlap. A column ``spans`` of ``docs`` is replaced.
    """
    sections = unused_name("sections", docs)
    moved = F.transform(sections, lambda c: F.transform(c["spans"], lambda s: F.struct(
        (s["start"] + c["at"]).alias("start"), s["kind_no"].alias("kind_no"), (s["end"] + c["at"]).alias("end"),
        s["kind"].alias("kind"), s["score"].alias("score"))))
    return _with_sections(docs, sections).withColumn("spans", F.flatten(moved)).drop(sections)


def _with_sections(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the sections of each text: (at, text, spans), where spans count from the section's start.

    No match crosses the end of a section, so the work grows with the text's length however many matches it has.
    """
    own = F.coalesce("text", F.lit(""))
    cut = F.regexp_extract_all(own, F.lit(f"(?s)\\G(?:.{{{SECTION_CHARS},}}?{_BREAK}|.+)"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,text:string>>").alias("done"))
    placed = F.aggregate(cut, start, lambda so_far, part: F.struct(
        (so_far["at"] + F.length(part)).alias("at"),
        F.concat(so_far["done"], F.array(F.struct(so_far["at"].alias("at"), part.alias("text")))).alias("done")),
        lambda so_far: so_far["done"])

    def prepared(section: Column) -> Column:
        at, text = section["at"], section["text"]
        marks = _JOINT + _DOT + _OPEN + _CLOSE
        before = F.greatest(at - CONTEXT_CHARS, F.lit(0))
        return F.struct(
            at.alias("at"), text.alias("text"),
            F.when(text.rlike(f"[{marks}]"), F.translate(text, marks, _OTHER * 4)).otherwise(text).alias("clean"),
            F.when(at > 0, F.substring(own, before + 1, at - before)).otherwise("").alias("before"),
            F.when(F.length(text) < SECTION_CHARS, "").otherwise(
                F.substring(own, at + F.length(text) + 1, F.lit(CONTEXT_CHARS))).alias("after"))

    # A column of its own, so that this is done once for all patterns.
    return docs.withColumn(name, F.transform(placed, prepared)).withColumn(name, F.transform(name, lambda c: F.struct(
        c["at"].alias("at"), c["text"].alias("text"), _spans(c["clean"], c["before"], c["after"]).alias("spans"))))


def _spans(text: Column, before: Column, after: Column) -> Column:
    """The spans of all kinds in a section; ``before`` and ``after`` are the characters around it."""
    dotted = F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    joined = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", _JOINT)
    around = F.concat(before, text, after)
    shift = F.length(before)
    found = [
        _matches("email", around, shift, text.contains("@"), dotted, _EMAIL, lambda m: F.lit(True)),
        _matches("ip", around, shift, text.rlike(r"[0-9]\.[0-9]"), text, _IP,
                 lambda m: m.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")),
        _matches("card", around, shift, text.rlike("[0-9](?:[ -]?[0-9]){11}"), joined, _CARD,
                 lambda m: _luhn(F.replace(m, F.lit(_JOINT), F.lit("")))),
        _matches("phone", around, shift, text.contains("+"), text, _PHONE,
                 lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(9, 15)),
        _matches("iban", around, shift, text.rlike("[A-Z][0-9]{2}"), text, _IBAN,
                 lambda m: _mod_97(F.replace(m, F.lit(" "), F.lit("")))),
        _matches("national_id", around, shift, text.rlike("[0-9]-[0-9]{2}-[0-9]"), text, _NATIONAL_ID, lambda m: F.lit(True)),
    ]
    return F.array_sort(F.flatten(F.array(*found)))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def list_spans(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of these kinds, in order, with commas between."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span; of overlapping spans the first one names the whole stretch.

    Texts without spans, null ones too, stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"),
            F.concat(done["parts"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))).alias("parts"),
        )).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts")))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars``, if there, follows the new text."""
    sections = unused_name("sections", docs)
    masked = F.array_join(F.transform(sections, lambda c: mask(c["text"], c["spans"])), "")
    found = _with_sections(docs, sections).withColumn("text", F.when(F.col("text").isNotNull(), masked)).drop(sections)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def _matches(kind: str, around: Column, shift: Column, possible: Column, searched: Column, pattern: str, confirm) -> Column:
    """Spans of one kind; ``searched`` is the text with marks in it, which begins at ``shift`` of the text ``around`` it."""
    # Split at both ends of each match, every second piece is a match.
    pieces = F.split(F.regexp_replace(searched, pattern, f"{_OPEN}$0{_CLOSE}"), f"[{_OPEN}{_CLOSE}]", -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"),
                     F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece)
        span = F.struct(done["at"].alias("start"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~done["match"]).alias("match"),
                        F.when(done["match"], F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    confirmed = F.filter(F.aggregate(pieces, start, step, lambda done: done["found"]), lambda s: confirm(s["value"]))

    def scored(span: Column) -> Column:
        start = span["start"] + shift
        before = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        context = F.lower(F.concat_ws(" ", F.substring(around, before + 1, start - before),
                                      F.substring(around, span["end"] + shift + 1, F.lit(CONTEXT_CHARS))))
        bonus = F.when(context.rlike(f"\\b(?:{CONTEXT_WORDS[kind]})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"),
                        span["end"].alias("end"), F.lit(kind).alias("kind"),
                        F.round(F.lit(SCORES[kind]) + bonus, 2).alias("score"))

    kept = F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= MIN_SCORE)
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>")
    return F.when(possible, kept).otherwise(none)


def _luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, less nine if that is over nine; the sum ends in 0."""
    def term(char: Column, place: Column) -> Column:
        digit = char.cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 1, doubled).otherwise(digit)

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, x: total + x) % 10 == 0


def _mod_97(account: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, is 1 mod 97."""
    turned = F.concat(F.substring(account, 5, 60), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), (rest * 10 + F.ascii(char) - 48) % 97).otherwise(
            (rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1
