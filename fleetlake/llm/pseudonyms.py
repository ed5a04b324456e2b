"""Format-preserving pseudonyms for personal data in texts, in DataFrame operations only.

Values are found by pattern and then validated: card numbers by their check
digit, addresses by the range of their parts, dates by the calendar. A valid
value is replaced by the image of a keyed Feistel permutation of its own format,
so the text keeps its length and a card number still has a right check digit. The
permutation depends on the key and the kind of value alone: equal values have
equal pseudonyms in all documents, and different values different ones.

A date with slashes is read as month/day/year if the calendar has such a day, and
else as day/month/year: 05/12/1985 is 12 May, 25/12/1985 is 25 December. Its
pseudonym is written so that the same rule reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An even number, so that both halves end where they began.
ROUNDS = 8
DIGITS = "0123456789"
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}+)++"
#: A labelled key, token or password of any length: parts joined by dots, one of them
#: of 16 or more characters, and a digit somewhere.
SECRET = (
    r"(?<![\w+/-])(?=[\w+/.-]{16})(?<=(?i:token|secret|password|passwd|key)[\s\"']{0,3}[=:][\s\"']{0,3})"
    r"(?=[A-Za-z_+/.-]*+\d)(?=(?:[\w+/-]{1,15}\.)*+[\w+/-]{16})[\w+/-]++(?:\.[\w+/-]++)*+"
)
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATES = {
    "yyyy-MM-dd": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])",
    "dd.MM.yyyy": r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\.?\d)",
    "MM/dd/yyyy": r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])",
}
PHONE = (
    r"(?:(?<![\d+])\+?1[ .-]?)?(?<![\d-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
)
CARD = r"(?<!\d)(?:\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
ANY = "|".join((EMAIL, SECRET, ADDRESS, *DATES.values(), PHONE, CARD))

#: Dates up to the end of 2099, as numbers of days; their count is the product of the two factors.
FIRST_DAY, DAY_FACTORS = "1899-12-30", (319, 229)


def _number(*parts: Column) -> Column:
    """A keyed number from 0 to 2^60 - 1."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 15), 16, 10).cast("long")


def _rounds(left: Column, right: Column, mixed: Callable[[Column, Column, Column], Column]) -> Column:
    """A Feistel network over two halves: each round moves one half by a keyed function of the other."""
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))),
        F.struct(left.alias("a"), right.alias("b")),
        lambda s, i: F.struct(s.b.alias("a"), mixed(s.a, s.b, i).alias("b")),
    )


def permute_text(value: Column, key: str, kind: str, alphabets: tuple[str, ...]) -> Column:
    """Permutes strings; each character of an alphabet stays in it, others stay as they are."""

    def mixed(own: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other), 256)

        def moved(c: Column, at: Column, first: Column) -> Column:
            # A hash has steps for 15 characters; used again, a token's known header would give away the rest.
            later = F.sha2(F.concat_ws("|", first, F.floor(at / 15).cast("string")), 256)
            steps = F.when(at < 15, first).otherwise(later)
            step = F.conv(F.substr(steps, (at * 4) % 60 + 1, F.lit(4)), 16, 10).cast("int")
            found = c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                new = F.substr(F.lit(letters), (place - 1 + step) % len(letters) + 1, F.lit(1))
                found = F.when((c != "") & (place > 0), new).otherwise(found)
            return found

        # As an array's only element, the hash of the other half is computed once, not for each character.
        moves = lambda first: F.array_join(F.transform(F.split(own, ""), lambda c, at: moved(c, at, first)), "")
        return F.transform(F.array(stream), moves)[0]

    half = F.floor(F.length(value) / 2).cast("int")
    end = _rounds(F.substr(value, F.lit(1), half), F.substr(value, half + 1), mixed)
    return F.concat(end.a, end.b)


def permute_pair(left: Column, right: Column, key: str, kind: str, sizes: tuple[int, int]) -> tuple[Column, Column]:
    """Permutes pairs of numbers below ``sizes``."""

    def mixed(own: Column, other: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1])
        return (own + _number(F.lit(key), F.lit(kind), i.cast("string"), other.cast("string")) % size) % size

    end = _rounds(left.cast("long"), right.cast("long"), mixed)
    return end.a, end.b


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(s: Column, c: Column) -> Column:
        is_digit = c.rlike(r"^\d$")
        return F.struct(
            F.concat(s.text, F.when(is_digit, F.substr(digits, s.at, F.lit(1))).otherwise(c)).alias("text"),
            (s.at + is_digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(value, ""), start, put, lambda s: s.text)


def _luhn_sum(digits: Column) -> Column:
    """The check sum, when the last digit counts once, the one before twice, and so on."""

    def part(c: Column, at: Column) -> Column:
        doubled = c.cast("int") * (1 + at % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    backwards = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(backwards, part), F.lit(0), lambda a, b: a + b)


def _email(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    name = permute_text(F.substr(value, F.lit(1), at - 1), key, "email", (DIGITS, *LETTERS))
    return F.concat(name, F.substr(value, at))


def _secret(value: Column, key: str) -> Column:
    """Hexadecimal secrets stay hexadecimal."""
    found = permute_text(value, key, "secret", (DIGITS, *LETTERS))
    for letters in ("abcdef", "ABCDEF"):
        of_hex = permute_text(value, key, "secret", (DIGITS + letters,))
        found = F.when(value.rlike(f"^[0-9{letters}]+$"), of_hex).otherwise(found)
    return found


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    left, right = permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], key, "address", (65536, 65536))
    image = F.concat_ws(".", *(x.cast("string") for h in (left, right) for x in (F.floor(h / 256), h % 256)))
    return F.when(F.forall(part, lambda p: p < 256), image).otherwise(value)


def _date(value: Column, key: str, form: str) -> Column:
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    day_first = F.lit(False)
    if form == "MM/dd/yyyy":
        day_first = day.isNull()
        day = F.coalesce(day, F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).cast("date"))
    n = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    a, b = DAY_FACTORS
    left, right = permute_pair(F.floor(n / b), n % b, key, "date", DAY_FACTORS)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (left * b + right).cast("int"))
    # A day up to the 12th would be read as a month.
    image = F.when(day_first & (F.dayofmonth(new) > 12), F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, form))
    return F.when(n.between(0, a * b - 1), image).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays: what stands apart after a plus sign, or all but the last ten digits."""
    digits = _digits(value)
    kept = F.greatest(F.length(F.regexp_extract(value, r"^\+(\d{1,3})\D", 1)), F.length(digits) - 10)
    image = permute_text(F.substr(digits, kept + 1), key, "phone", (DIGITS,))
    return F.when(F.length(digits).between(8, 15), _refill(value, F.concat(F.substr(digits, F.lit(1), kept), image))).otherwise(value)


def _card(value: Column, key: str) -> Column:
    """The first digit stays and the last is the new check digit."""
    digits = _digits(value)
    middle = permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card", (DIGITS,))
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), middle)
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(digits) % 10 == 0, _refill(value, F.concat(body, check.cast("string")))).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value, or the value itself if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    found = F.when(F.contains(value, F.lit("@")), _email(value, key)).when(whole(ADDRESS), _address(value, key))
    for form, pattern in DATES.items():
        found = found.when(whole(pattern), _date(value, key, form))
    return found.when(whole(CARD), _card(value, key)).when(whole(PHONE), _phone(value, key)).otherwise(_secret(value, key))


def replace_values(text: Column, key: str) -> Column:
    """The whole text with every valid value replaced; a text without any is returned as it is."""
    between = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, values, lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(ANY), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; every row and other column stays.

    Found are e-mail addresses, labelled secrets, IPv4 addresses, dates from 1900
    to 2099, phone numbers and card numbers. A null text stays null.
    """
    if not key:
        raise ValueError("a key is needed")
    return docs.withColumn(text_col, replace_values(F.col(text_col), key))
