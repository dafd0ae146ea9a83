"""Personal data replaced by keyed surrogates of the same kind and form.

Found are e-mail addresses, phone, card and social-security numbers, IPv4
addresses, access keys and other secrets, and names after a form of address.
A surrogate is computed from a secret key and the entity's plain value, so
every mention of an entity gets the same one in all documents, however it is
spelled (letter case, separators).  It keeps the form: digits, letters and
separators stay what they are, card numbers stay valid, IP addresses stay in
range, and names keep script and gender.  A given name has one gender in all
documents: that of the forms of address before it, or none if they differ.

Names found after a form of address are also replaced where they stand without
one in the same document.

Two entities must not share a surrogate, and none may be an entity that really
occurs.  This is checked over the distinct entities of all documents; those
that clash are computed anew with the next attempt number until none do.

Everything is built from Spark's own functions.  Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwright.session import checkpoint, shuffle_partitions

FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|г-жа"
MALE = "Mr|Herr|Monsieur|Sr|Señor|г-н"
TITLE = rf"(?:{FEMALE}|{MALE}|Dr|Prof)"
TITLES = rf"(?:{TITLE}(?:\. ?| )){{1,4}}"
PARTICLES = "van|von|vom|der|den|de|del|della|di|da|das|do|dos|du|des|la|las|le|los|el|al|bin|bint|ibn|ben|ter|ten|te|zu|zum|zur|af|av|y"
# Repeated groups have a limit, since each repetition takes room on the stack of the search.
LETTERS = r"[\p{L}\p{M}]"
# A capitalised word, apostrophes inside included ("O'Brien"), the ending of "Smith's" not.
CAPITALISED = rf"\p{{Lu}}(?:{LETTERS}++|(?=['’]))(?:['’](?![sS](?!\p{{L}})){LETTERS}++){{0,3}}"
# With particles before it ("van der", "al-", "d'") and further words after hyphens; or an initial.
NAME_WORD = rf"(?:(?:{PARTICLES}) ){{0,3}}(?:\p{{Ll}}{{1,4}}['’-])?(?!{TITLE}[. ])(?:{CAPITALISED}(?:-{LETTERS}++){{0,5}}|\p{{Lu}}\.(?:-?\p{{Lu}}\.){{0,5}})"
# Up to six words.  A longer run of capitalised words is a heading, in which only the first is taken for a name.
NAME = rf"{NAME_WORD}(?:(?: ?(?<=[ .]){NAME_WORD}){{0,5}}+(?! {NAME_WORD}))?"
# The parts of a name that get surrogates: what is capitalised or follows a hyphen.
NAME_PART = rf"(?<!{LETTERS})(?:{CAPITALISED}|\p{{Lu}}|(?<=\p{{L}}-){LETTERS}++)"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++){1,9}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+(.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])",
    "key": r"(?<!\w)A[KS]IA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<!\w)(?=[a-f]*+\d)(?=\d*+[a-f])[0-9a-f]{16,}+(?!\w)",
    "name": rf"(?<!\p{{L}}){TITLES}{NAME}",
}
ANY = "|".join(PATTERNS.values())
# No pattern matches a text without a digit and without any of these.
NEEDED = ["@", "AKIA", "ASIA", *(f"{title}{after}" for title in f"{FEMALE}|{MALE}|Dr|Prof".split("|") for after in (" ", "."))]

# Per script: letters it is told by, consonants and vowels for names, and the endings of female, male and family names.
SCRIPTS = [
    (r"\p{IsCyrillic}", "бвгдклмнрст", "аеиоу", ("на", "мир", "ов")),
    (r"\p{IsGreek}", "βγδκλμνπρστ", "αεηιο", ("να", "νος", "ίδης")),
    (r"\p{L}", "bdfgklmnrst", "aeiou", ("na", "no", "er")),
]


def kind_of(mention: Column) -> Column:
    out = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        out = F.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def _name_of(mention: Column) -> Column:
    """A name without the forms of address before it."""
    return F.regexp_replace(mention, f"^{TITLES}", "")


def _parts(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(NAME_PART), 0)


def entities_of(mention: Column, kind: Column) -> Column:
    """The entities of one mention as (kind, value): the plain value, or each part of a name.

    The last word of a name, with all its hyphened parts, is the family name.
    """
    entity = lambda k, v: F.struct(k.alias("kind"), v.alias("value"))
    given = F.when(mention.rlike(rf"^(?:{TITLE}\.? ?)*(?:{FEMALE})\b"), F.lit("female")).when(
        mention.rlike(rf"^(?:{TITLE}\.? ?)*(?:{MALE})\b"), F.lit("male")).otherwise(F.lit("given"))
    parts = _parts(_name_of(mention))
    before = F.size(parts) - F.size(_parts(F.regexp_extract(mention, r"[^ ]+$", 0)))
    names = F.transform(parts, lambda part, i: entity(F.when(i < before, given).otherwise(F.lit("family")), F.lower(part)))
    plain = F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(mention, r"\D", "")).when(
        kind == "email", F.lower(mention)).otherwise(mention)
    return F.when(kind == "name", names).otherwise(F.array(entity(kind, plain)))


def _number(seed: Column, place: Column) -> Column:
    """A number below 2^48 for each place, from the keyed seed."""
    digest = F.sha2(F.concat_ws(":", seed, place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def _pick(signs: str, number: Column) -> Column:
    return F.substring(F.lit(signs), F.pmod(number, F.lit(len(signs))).cast("int") + 1, F.lit(1))


def _respelled(value: Column, seed: Column, letters: str) -> Column:
    """Digits, small and capital letters replaced one by one; other signs stay."""
    def sign(own: Column, place: Column) -> Column:
        number = _number(seed, place + 1)
        return (F.when(own.rlike("[0-9]"), _pick("0123456789", number)).when(own.rlike("[a-z]"), _pick(letters, number))
                .when(own.rlike(r"\p{Lu}"), F.upper(_pick(letters, number))).when(own.rlike(r"\p{L}"), _pick(letters, number)).otherwise(own))
    return F.array_join(F.transform(F.split(value, ""), sign), "")


def _checked(digits: Column) -> Column:
    """A card number with its last digit set so that the Luhn sum is a multiple of ten."""
    body = F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.sequence(F.lit(1), F.length(body)), lambda i: F.when(
        i % 2 == 1, doubled(F.substring(body, i, F.lit(1)).cast("int"))).otherwise(F.substring(body, i, F.lit(1)).cast("int")))
    total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
    return F.concat(F.reverse(body), F.pmod(-total, F.lit(10)).cast("string"))


def keyed(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """An entity with the seed of its surrogate, which nobody can compute without the key."""
    seed = F.sha2(F.concat_ws(":", F.lit(key), kind, value, attempt.cast("string")), 256)
    return F.struct(kind.alias("kind"), value.alias("value"), attempt.alias("attempt"), seed.alias("seed"))


def surrogate(entity: Column) -> Column:
    """The surrogate of a keyed entity's plain value."""
    kind, value, attempt, seed = (entity[name] for name in ("kind", "value", "attempt", "seed"))
    letters, digits = "abcdefghijklmnopqrstuvwxyz", _respelled(value, seed, "abcdef")
    name = None
    for script, consonants, vowels, endings in reversed(SCRIPTS):
        syllables = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: F.concat(
            _pick(consonants, _number(seed, i)), _pick(vowels, _number(seed, -i)))), "")
        ending = F.when(kind == "female", endings[0]).when(kind == "male", endings[1]).when(kind == "family", endings[2]).otherwise("")
        spelled = F.concat(syllables, ending)
        name = spelled if name is None else F.when(value.rlike(script), spelled).otherwise(name)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(_number(seed, i), F.lit(254)) + 1).cast("string")), ".")
    domain = F.regexp_extract(value, r"(\.[^.]+)$", 1)
    address = F.concat(_respelled(F.substring(value, F.lit(1), F.length(value) - F.length(domain)), seed, letters), domain)
    return (F.when(kind == "ip", octets).when(kind == "email", address)
            .when(kind == "card", _checked(F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(value)))))
            .when(kind == "key", F.concat(F.substring(value, 1, 4), _respelled(F.substring(value, F.lit(5), F.length(value)), seed, letters)))
            .when(kind.isin("phone", "ssn", "secret"), digits).otherwise(name))


def _in_form(shown: Column) -> Column:
    """A surrogate written the way the mention was: separators, capitals, form of address."""
    mention, kind, made, first = (shown.getField(name) for name in ("text", "kind", "made", "first"))
    place = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), r"\D", ""))
    spaced = F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), lambda i: F.when(
        F.substring(mention, i, F.lit(1)).rlike("[0-9]"), F.substring(first, place(i), F.lit(1))).otherwise(F.substring(mention, i, F.lit(1)))), "")
    name = _name_of(mention)
    spelled = F.zip_with(_parts(name), made, lambda part, new: F.when(F.length(part) == 1, F.upper(F.substring(new, 1, 1))).when(
        part == F.lower(part), new).otherwise(F.initcap(new)))
    named = F.concat(F.substring(mention, F.lit(1), F.length(mention) - F.length(name)), F.array_join(F.zip_with(
        F.split(name, NAME_PART, -1), spelled, lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), ""))
    return (F.when(kind.isin("phone", "card", "ssn"), spaced).when(kind == "name", named)
            .when((kind == "email") & (mention == F.upper(mention)), F.upper(first)).otherwise(first))


def _mentions(text: Column) -> Column:
    """Text and kind of each match, in order; an array of none for most texts, told by a quick look."""
    possible = text.rlike("[0-9]")
    for sign in NEEDED:
        possible = possible | text.contains(sign)
    found = F.when(possible, F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(F.array().cast("array<string>"))
    return F.transform(found, lambda m: F.struct(m.alias("text"), kind_of(m).alias("kind")))


def clashing_entities(entities: DataFrame, key: str, maker=surrogate) -> DataFrame:
    """(kind, value, attempt) of the distinct entities whose first surrogate can't be used."""
    # Surrogates take time, and small tables would be merged into one task.
    rows = entities.repartition(shuffle_partitions(entities.sparkSession), "kind", "value")
    rows = checkpoint(rows.select("kind", "value", F.lit(0).alias("attempt")))
    while True:
        made = rows.withColumn("entity", keyed(F.col("kind"), F.col("value"), F.col("attempt"), key))
        # As an element of an array, the seed is computed once, not again for each sign.
        made = made.withColumn("made", F.transform(F.array("entity"), maker)[0]).drop("entity")
        claims = made.groupBy("made").agg(F.min(F.struct("attempt", "kind", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        real = rows.select(F.col("value").alias("made")).distinct().withColumn("real", F.lit(True))
        unusable = claims.join(real, "made", "left").where((F.col("n") > 1) | F.col("real"))
        lost = checkpoint(made.join(unusable, "made").where(F.col("real").isNotNull() | (F.struct("attempt", "kind", "value") != F.col("owner")))
                          .select("kind", "value", (F.col("attempt") + 1).alias("again")))
        if lost.isEmpty():
            return rows.where("attempt > 0")
        rows = checkpoint(rows.join(lost, ["kind", "value"], "left").select("kind", "value", F.coalesce("again", "attempt").alias("attempt")))


def with_settled_kind(entities: DataFrame) -> DataFrame:
    """Distinct entities with ``settled``, their kind once each given name has one gender."""
    kind = F.col("kind")
    is_given = kind.isin("female", "male", "given")
    gender, name = F.when(kind != "given", kind), Window.partitionBy("value", is_given)
    least, most = F.min(gender).over(name), F.max(gender).over(name)
    return entities.withColumn("settled", F.when(~is_given, kind).when(least == most, least).otherwise("given"))


def _names_found(mentions: Column, made: Column) -> Column:
    """(value, made) of each capitalised part, longer than an initial, of the names among the mentions."""
    pairs = F.flatten(F.zip_with(mentions, made, lambda m, own: F.when(m["kind"] == "name", F.zip_with(
        _parts(_name_of(m["text"])), own, lambda part, new: F.struct(part.alias("part"), new.alias("made")))).otherwise(F.array())))
    return F.filter(pairs, lambda p: (F.length(p["part"]) > 1) & (p["part"] != F.lower(p["part"])))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", maker=surrogate) -> DataFrame:
    """Per row of ``docs``: doc_id, the text with surrogates, and how many mentions were replaced."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("mentions", _mentions(F.col("text")))
    parts = F.flatten(F.transform("mentions", lambda m: entities_of(m["text"], m["kind"])))
    found = with_settled_kind(checkpoint(rows.select(F.inline(parts)).distinct()))
    clashes = clashing_entities(found.select(F.col("settled").alias("kind"), "value").distinct(), key, maker)
    changes = checkpoint(found.join(clashes.withColumnRenamed("kind", "settled"), ["settled", "value"], "left")
                         .where("attempt is not null or settled != kind").select("kind", "value", "settled", F.coalesce("attempt", F.lit(0)).alias("attempt")))
    changed = F.create_map().cast("map<string,struct<settled:string,attempt:int>>")
    if not changes.isEmpty():
        # Changes travel with the documents that need them.
        row_key = F.xxhash64("doc_id", "text")
        needed = rows.select(row_key.alias("_row"), F.inline(parts)).distinct().join(changes, ["kind", "value"])
        needed = needed.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws(":", "kind", "value"), F.struct("settled", "attempt")))).alias("changed"))
        rows = rows.withColumn("_row", row_key).join(needed, "_row", "left")
        changed = F.coalesce("changed", changed)

    def settled(entity: Column) -> Column:
        change = F.try_element_at(changed, F.concat_ws(":", entity["kind"], entity["value"]))
        return keyed(F.coalesce(change["settled"], entity["kind"]), entity["value"], F.coalesce(change["attempt"], F.lit(0)), key)

    # One column per step, so that no step is computed again for each sign of the next.
    rows = rows.withColumn("entities", F.transform("mentions", lambda m: F.transform(entities_of(m["text"], m["kind"]), settled)))
    rows = rows.withColumn("made", F.transform("entities", lambda own: F.transform(own, maker)))
    rows = rows.withColumn("shown", F.zip_with("mentions", "made", lambda m, made: F.struct(m["text"].alias("text"), m["kind"].alias("kind"), made.alias("made"), made[0].alias("first"))))
    rows = rows.withColumn("shown", F.transform("shown", _in_form))
    rows = rows.withColumn("names", _names_found(F.col("mentions"), F.col("made"))).withColumn("plain", F.when(F.size("mentions") > 0, F.split("text", ANY, -1)))
    rows = rows.withColumn("spellings", F.concat_ws("|", F.array_distinct(F.flatten(F.transform("names", lambda n: F.array(n["part"], F.initcap(n["part"]), F.upper(n["part"])))))))
    untitled = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.col("spellings"), F.lit(r")(?![\p{L}\p{M}])"))
    again = F.when(F.size("names") > 0, F.transform("plain", lambda p: F.regexp_extract_all(p, untitled, F.lit(0))))
    rows = rows.withColumn("again", again)

    def renamed(name: Column) -> Column:
        made = F.filter("names", lambda n: F.lower(n["part"]) == F.lower(name))[0]["made"]
        return F.when(name == F.upper(name), F.upper(made)).otherwise(F.initcap(made))

    plain = F.when(F.size("names") > 0, F.zip_with("plain", "again", lambda p, names: F.array_join(F.zip_with(
        F.split(p, untitled, F.lit(-1)), F.transform(names, renamed), lambda rest, new: F.concat(rest, F.coalesce(new, F.lit("")))), ""))).otherwise(F.col("plain"))
    rows = rows.withColumn("plain", plain)
    text = F.array_join(F.zip_with("plain", "shown", lambda plain, made: F.concat(plain, F.coalesce(made, F.lit("")))), "")
    return rows.select("doc_id", F.when(F.size("mentions") > 0, text).otherwise(F.col("text")).alias("text"),
                       (F.greatest(F.size("mentions"), F.lit(0)) + F.greatest(F.size(F.flatten("again")), F.lit(0))).alias("replaced"))
