"""Personal data replaced by consistent surrogates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import checkpointed, read_table

# What is looked for, in the order in which a place is tried.
EMAIL = r"(?<![\w.+%-])[\w.+%-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,6}"
SECRET = r"(?<![0-9A-Za-z])[0-9a-f]{32,128}(?![0-9A-Za-z])"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CARD = r"(?<![\w.+-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?!\d)"
# A form of address and the name after it; the first list is for women.
WOMEN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа"
MEN = r"Mr|Herr|Monsieur|Señor|Sr|Signor|Господин"
NAME = rf"(?<!\w)(?:{WOMEN}|{MEN})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
ANY = "|".join((EMAIL, SECRET, IP, CARD, PHONE, NAME))
# Texts without this hold nothing of the above; it is far cheaper to look for.
HINT = rf"[0-9@]|(?<!\w)(?=[FHMSГ])(?:{WOMEN}|{MEN})\.? \p{{Lu}}"

# Words of names get stems for surrogates; an ending shows the gender, as in some
# languages' surnames, so that Mr and Mrs Smith stay recognisable as relatives.
ENDINGS = r"(?:na?|на?)$"

# Syllables that surrogate names are put together from, by script.
LATIN = ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo")
CYRILLIC = ("ба", "де", "фи", "го", "ха", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зо")


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes a string of 15 card digits."""
    at = lambda i: F.substring(digits, i, 1).cast("int")
    doubled = lambda i: F.when(at(i) > 4, at(i) * 2 - 9).otherwise(at(i) * 2)
    total = sum((doubled(i) if i % 2 else at(i) for i in range(1, 16)), F.lit(0))
    return F.pmod(-total, F.lit(10)).cast("string")


def entity_kind(value: Column) -> Column:
    """What a match is: its kind, or null for a number that is no card."""
    digits = F.regexp_replace(value, "[ -]", "")
    is_card = luhn_digit(F.substring(digits, 1, 15)) == F.substring(digits, 16, 1)
    return (
        F.when(value.contains("@"), "email").when(value.rlike(rf"^{IP}$"), "ip")
        .when(value.rlike(rf"^{CARD}$"), F.when(is_card, "card"))
        .when(value.rlike(r"^\+"), "phone").when(value.rlike(r"^[0-9a-f]+$"), "secret").otherwise("name")
    )


def is_name(value: Column) -> Column:
    return value.rlike(rf"^(?:{WOMEN}|{MEN})\b")


def name_words(value: Column) -> Column:
    """The words after a form of address as (value, kind), each led by its kind.

    So "Mr John Smith" and "Mr. Smith" share the surname and its surrogate.
    """
    words = F.split(value, " ")
    kinds = F.when(F.size(words) > 2, F.array(F.lit("first"), F.lit("surname"))).otherwise(F.array(F.lit("surname")))
    return F.zip_with(F.slice(words, 2, 2), kinds, lambda word, kind: F.struct(F.concat_ws(" ", kind, word).alias("value"), kind.alias("kind")))


def renamed(value: Column, known: Column) -> Column:
    """A name with surrogates for its words; the form of address stays and decides their ending."""
    latin, other = (F.when(value.rlike(rf"^(?:{WOMEN})\b"), f"{n}{a}").otherwise(n) for n, a in (("n", "a"), ("н", "а")))
    ending = F.when(value.rlike(r"\p{IsCyrillic}+$"), other).otherwise(latin)
    words = F.transform(name_words(value), lambda w: F.concat(F.element_at(known, w["value"]), ending))
    return F.concat_ws(" ", F.array(F.substring_index(value, " ", 1)), words)


def _nibbles(value: Column, key: str, attempt: Column) -> Column:
    """A keyed stream of 128 numbers from 0 to 15 for a value."""
    seed = F.concat_ws("\n", F.lit(key), attempt.cast("string"), value)
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("\n2")), 256))
    return F.transform(F.split(stream, ""), lambda c: F.conv(c, 16, 10).cast("int"))


def surrogate(value: Column, kind: Column, stream: Column, attempt: Column) -> Column:
    """A made-up value of the same kind and format, fixed by its keyed stream.

    Digits become digits and letters letters of the same case; separators stay.
    Emails move to a reserved domain, addresses to a reserved network, cards keep
    a valid check digit, telephone numbers their country code, and words of names
    their script. Later attempts draw longer names, domains and, in the
    end, telephone numbers, and addresses of a reserved network of the next protocol
    version, so that there are enough of them for any number of values.
    """
    number = lambda i, below: F.pmod(F.element_at(stream, i) * 16 + F.element_at(stream, i + 1), F.lit(below))

    def like(text: Column, digits_only: bool = False) -> Column:
        def one(char: Column, i: Column) -> Column:
            n = F.element_at(stream, F.pmod(i * 2, F.lit(126)) + 1) * 16 + F.element_at(stream, F.pmod(i * 2, F.lit(126)) + 2)
            digit = F.when(char.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string"))
            if digits_only:
                return digit.otherwise(char)
            return digit.when(char.rlike("[a-z]"), F.char(97 + F.pmod(n, F.lit(26)))).when(
                char.rlike("[A-Z]"), F.char(65 + F.pmod(n, F.lit(26)))
            ).when(char.rlike(r"[\w]|[^\x00-\x7F]"), F.char(97 + F.pmod(n, F.lit(26)))).otherwise(char)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    hexadecimal = lambda numbers: F.array_join(F.transform(numbers, lambda n: F.lower(F.hex(n))), "")
    email = F.concat(like(F.substring_index(value, "@", 1)), F.lit("@"), F.lower(F.hex(number(41, 256))), hexadecimal(F.slice(stream, 43, attempt * 2)), F.lit(".example.net"))
    ip = F.when(attempt < 6, F.concat_ws(".", 240 + number(1, 15), number(3, 256), number(5, 256), number(7, 254) + 1)).otherwise(
        F.concat(F.lit("2001:db8:"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: hexadecimal(F.slice(stream, i * 4 + 1, 4))), ":"))
    )
    shape = like(value, digits_only=True)
    first15 = F.substring(F.regexp_replace(shape, "[ -]", ""), 1, 15)
    card = F.concat(F.regexp_replace(shape, ".$", ""), luhn_digit(first15))
    country = F.regexp_extract(value, r"^\+\d{1,3}?(?=\D)|^\+\d{1,3}", 0)
    more = F.array_join(F.transform(F.slice(stream, 100, F.floor(attempt / 4).cast("int")), lambda n: F.pmod(n, F.lit(10)).cast("string")), "")
    phone = F.concat(country, F.regexp_replace(shape, r"^\+\d{1,3}?(?=\D)|^\+\d{1,3}", ""), more)
    secret = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.lower(F.hex(F.element_at(stream, F.pmod(i, F.lit(128)) + 1)))), "")
    cyrillic = value.rlike(r"\p{IsCyrillic}+$")
    syllables = F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    spoken = F.array_join(F.transform(F.slice(stream, 1, attempt + 3), lambda n: F.element_at(syllables, n + 1)), "")
    name = F.initcap(spoken)
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card)
        .when(kind == "phone", phone).when(kind == "secret", secret).otherwise(name)
    )


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct (value, kind) rows, without collisions.

    Two values never share a surrogate and no surrogate is itself among the
    values. Whatever collides is drawn again, except the first of those that
    meet, until nothing does.
    """
    drawn = values.withColumn("attempt", F.lit(0))
    while True:
        streams = drawn.withColumn("stream", _nibbles(F.col("value"), key, F.col("attempt")))
        drawn = checkpointed(streams.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("stream"), F.col("attempt"))).drop("stream"))
        meeting = Window.partitionBy("surrogate").orderBy("attempt", "value")
        word = F.regexp_replace(F.regexp_replace("value", "^(?:first|surname) ", ""), ENDINGS, "")
        real = values.select(F.when(F.col("kind").isin("first", "surname"), word).otherwise(F.col("value")).alias("surrogate")).distinct().withColumn("real", F.lit(True))
        checked = drawn.withColumn("n", F.row_number().over(meeting)).join(real, "surrogate", "left")
        again = (F.col("n") > 1) | F.col("real").isNotNull()
        if checked.where(again).isEmpty():
            return drawn.select("value", "surrogate")
        drawn = checked.select("value", "kind", (F.col("attempt") + again.cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with personal data in the text replaced, and how much.

    Finds email and IP addresses, card numbers with a valid check digit,
    international telephone numbers, secret keys, and names after a form of
    address. One value gets the same surrogate wherever it occurs; different
    values get different ones. A surname keeps its surrogate with and without a first
    name, and whatever the form of address. All rows and columns stay; ``n_replaced`` is added
    (replacing a column of that name). Null texts stay null.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).cast("string").alias("text"))
    hit = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    hits = rows.where(hit).withColumn("digest", F.sha2("text", 256)).withColumn("found", found)
    # Equal texts share one row of surrogates, so copies cost nothing more.
    value = F.col("value")
    each = hits.select("digest", F.explode("found").alias("value")).distinct().withColumn("kind", entity_kind(value)).where("kind IS NOT NULL")
    words = F.when(F.col("kind") == "name", name_words(value)).otherwise(F.array(F.struct("value", "kind")))
    inside = checkpointed(each.select("digest", F.inline(words)).distinct())
    known = surrogates(inside.select("value", "kind").distinct(), key)
    maps = checkpointed(inside.join(known, "value").groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("known")))
    gaps = F.split("text", ANY, -1)
    new = F.transform("found", lambda v: F.when(is_name(v), renamed(v, F.col("known"))).otherwise(F.coalesce(F.element_at("known", v), v)))
    rebuilt = F.array_join(F.zip_with(gaps, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    count = F.size(F.filter("found", lambda v: is_name(v) | F.coalesce(F.map_contains_key("known", v), F.lit(False))))
    changed = hits.join(maps, "digest", "left").select(
        "row", F.when(F.col("known").isNull(), F.col("text")).otherwise(rebuilt).alias("text"), F.when(F.col("known").isNull(), 0).otherwise(count).alias("n")
    )
    both = rows.where(~hit).select("row", "text", F.lit(0).alias("n")).unionByName(changed)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"]
    return both.select(*columns, F.col("n").cast("long").alias("n_replaced"))


def masked_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
