"""Pseudonyms for personal numbers, dates and addresses, by keyed permutations that keep each format.

Equal values get equal pseudonyms everywhere, and different values get different ones, so records stay linked. A
Feistel network makes the permutation: one half of a value is shifted by a keyed digest of the other, in turns. All of it
is SQL expressions. The key is a row that they read, never a part of them, so it stands in no plan and no event log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import fresh_name

ROUNDS = 8

#: What is looked for, in order of precedence. Every pattern starts where a word or number starts, and repetition is
#: bounded, so long texts are read in one pass.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])",
    "date": r"(?<![0-9-])(?:18|19|20|21)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "phone": r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|(?<![0-9A-Za-z])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
    "social": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9]|[A-Za-z])",
}

#: Card numbers as issuers print them, by digits in each group, the commonest first. These are also found beside other numbers.
GROUPINGS = ["13,19"], ["4", "4", "4", "4"], ["4", "6", "5"], ["4", "6", "4"], ["4", "4", "4", "4", "3"], ["6", "13"], ["4", "4", "4", "1"]
START, END = "(?<![0-9A-Za-z])", "(?![0-9A-Za-z])"

#: Dates of a full cycle of the calendar, 1800 to 2199, are numbered; their count is 189 x 773.
FIRST_DAY, LOW_DAYS, HIGH_DAYS = "1800-01-01", 189, 773


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _feistel(left: Column, right: Column, shift) -> Column:
    """``ROUNDS`` turns in which ``shift(half, other, turn, is_left)`` changes one half by the other."""
    def turn(state: Column, r: Column) -> Column:
        even = r % 2 == 0
        return F.struct(F.when(even, shift(state["a"], state["b"], r, True)).otherwise(state["a"]).alias("a"),
                        F.when(even, state["b"]).otherwise(shift(state["b"], state["a"], r, False)).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("a"), right.alias("b")), turn)


def _digest(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", key, *[p.cast("string") for p in parts]), 512)


def permute_text(value: Column, key: Column, hexadecimal: bool = False) -> Column:
    """Permute the digits and letters of ``value`` within their kinds; other characters keep their places."""
    def shift(half: Column, other: Column, r: Column, _: bool) -> Column:
        def moved(digest: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                by = F.conv(F.substring(digest, (i % 42) * 3 + 1, F.lit(3)), 16, 10).cast("int") + F.floor(i / 42).cast("int")
                code = F.ascii(c)
                ring = lambda low, n: F.chr((low + F.pmod(code - low + by, F.lit(n))).cast("long"))
                letters = 6 if hexadecimal else 26
                return (F.when(code.between(48, 57), ring(48, 10)).when(code.between(97, 96 + letters), ring(97, letters))
                        .when(code.between(65, 64 + letters), ring(65, letters)).otherwise(c))
            return F.array_join(F.transform(F.split(half, ""), one), "")
        return F.when(half == "", half).otherwise(_let(_digest(key, r, other), moved))

    middle = F.floor(F.char_length(value) / 2).cast("int")
    mixed = _feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.char_length(value)), shift)
    return _let(mixed, lambda s: F.concat(s["a"], s["b"]))


def _in_places(value: Column, changed) -> Column:
    """``value`` with ``changed(digits)`` in the places of its digits, so that a number has one pseudonym however it is printed.

    Null where ``changed`` is null.
    """
    def filled(digits: Column) -> Column:
        nth = lambda i: F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
        place = lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, nth(i), F.lit(1))).otherwise(c)
        return F.when(digits.isNotNull(), F.array_join(F.transform(F.split(value, ""), place), ""))

    return _let(_let(F.regexp_replace(value, "[^0-9]", ""), changed), filled)


def _social(value: Column, key: Column) -> Column:
    """The first valid number on the way that repeated permutation takes from a valid one, so different numbers stay different.

    One in nine is not valid, so 24 steps are as good as any number of them.
    """
    valid = lambda v: v.rlike(f"^(?:{PATTERNS['social']})$")
    step = lambda v: permute_text(v, key)
    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), step(value), lambda v, _: F.when(valid(v), v).otherwise(step(v)))


def permute_number(left: Column, right: Column, left_size: int, right_size: int, key: Column) -> Column:
    """Permute pairs of numbers from 0 up to ``left_size`` and ``right_size``, as a struct of ``a`` and ``b``."""
    def shift(half: Column, other: Column, r: Column, is_left: bool) -> Column:
        by = F.conv(F.substring(_digest(key, r, other), 1, 12), 16, 10).cast("long")
        return F.pmod(half + by, F.lit(left_size if is_left else right_size).cast("long"))

    return _feistel(left.cast("long"), right.cast("long"), shift)


def _luhn(digits: Column) -> Column:
    """The sum that a valid card number has as a multiple of ten. ``digits`` is text."""
    def add(total: Column, pair: Column) -> Column:
        return total + pair

    def part(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), add)


def _pattern(text: Column) -> Column:
    """``PATTERNS`` as one, with the valid card numbers of ``text`` before any longer run of digits that holds them.

    An expiry date, a security code or another number beside a card number would else be read as part of it.
    """
    *others, run = PATTERNS.values()
    plain = F.lit("|".join([*others, run]))
    forms = ["[ -]".join(f"[0-9]{{{n}}}" for n in sizes) for sizes in GROUPINGS]
    found = F.concat(*[F.regexp_extract_all(text, F.lit(f"{START}(?=[3-6]|2[2-7])(?=({form}){END})"), F.lit(1)) for form in forms])
    valid = F.array_distinct(F.filter(found, lambda v: _luhn(F.regexp_replace(v, "[ -]", "")) % 10 == 0))

    def with_cards(cards: Column) -> Column:
        card = F.concat(F.lit(f"{START}(?:"), F.array_join(cards, "|"), F.lit(f"){END}"))
        return F.when(F.size(cards) == 0, plain).otherwise(
            F.concat(F.lit("|".join(others) + "|"), card, F.lit("|(?!(?:[0-9][ -]?){1,18}"), card, F.lit(f"){run}")))

    return F.when(text.rlike("[0-9]{4}[ -]?[0-9]{4}"), _let(valid, with_cards)).otherwise(plain)


def _card(value: Column, key: Column) -> Column:
    """A valid card number becomes another valid one: all digits but the check digit are permuted."""
    def renewed(body: Column) -> Column:
        return F.concat(body, F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    def changed(digits: Column) -> Column:
        body = permute_text(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key)
        return F.when(_luhn(digits) % 10 == 0, _let(body, renewed))

    return F.coalesce(_in_places(value, changed), value)


def _address(value: Column, key: Column) -> Column:
    def renewed(s: Column) -> Column:
        return F.concat_ws(".", *[F.floor(s[h] / 256).cast("string") if not low else (s[h] % 256).cast("string")
                                  for h in "ab" for low in (0, 1)])

    part = lambda k: F.split_part(value, F.lit("."), F.lit(k)).cast("long")
    return _let(permute_number(part(1) * 256 + part(2), part(3) * 256 + part(4), 1 << 16, 1 << 16, key), renewed)


def _date(value: Column, key: Column) -> Column:
    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    renewed = lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), (s["a"] * HIGH_DAYS + s["b"]).cast("int")).cast("string")
    moved = _let(permute_number(F.floor(day / HIGH_DAYS), day % HIGH_DAYS, LOW_DAYS, HIGH_DAYS, key), renewed)
    return F.when(day.isNull(), value).otherwise(moved)  # such as 30 February


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that a pattern found. What turns out to be invalid stays as it is."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    of = lambda kind: F.concat(key, F.lit(f"/{kind}"))
    name, host = F.substring_index(F.lower(value), "@", 1), F.substring_index(value, "@", -1)
    return (F.when(is_a("email"), F.concat(permute_text(name, of("email")), F.lit("@"), host))
            .when(is_a("secret"), permute_text(value, of("secret"), hexadecimal=True))
            .when(is_a("address"), _address(value, of("address")))
            .when(is_a("date"), _date(value, of("date")))
            .when(is_a("social"), _social(value, of("number")))
            .when(is_a("phone"), _in_places(value, lambda digits: permute_text(digits, of("number"))))
            .otherwise(_card(value, of("card"))))


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text_column``, and the number of values replaced in ``count_column``.

    ``key`` is secret: whoever has it can undo the permutation. Found are e-mail addresses (the part before the @ is
    replaced), hexadecimal secrets, IPv4 addresses, ISO dates from 1800 to 2199, telephone and social security numbers, and
    card numbers whose check digit is right, also with other numbers beside them. The case of letters before the @ and the way a number
    is printed don't matter. A null text stays null with 0 values. A column that is called ``count_column`` already is replaced.
    """
    docs = docs.drop(count_column)
    found, new, pattern, secret = [fresh_name(docs, name) for name in ("found", "pseudonyms", "pattern", "secret")]
    secrets = docs.sparkSession.createDataFrame([(key,)], "secret string")
    text = F.col(text_column)
    # Most texts hold neither a digit nor an @, and nothing else needs the patterns.
    marked = docs.withColumn(pattern, F.when(text.rlike("[0-9@]"), _pattern(text)))
    marked = marked.withColumn(found, F.regexp_extract_all(text, F.col(pattern), F.lit(0)))
    marked = marked.withColumn(secret, secrets.scalar())
    marked = marked.withColumn(new, F.transform(found, lambda v: pseudonym(v, F.col(secret))))
    between = F.split(text, F.col(pattern), -1)
    whole = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col(found).alias("old"), F.col(new).alias("new")), lambda p: p["old"] != p["new"]))
    return marked.select(*[F.when(F.size(found) > 0, whole).otherwise(text).alias(c) if c == text_column else docs[c] for c in docs.columns],
                         F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)).alias(count_column))
