"""Finding names that were meant to be the same, through keys that close texts share.

Comparing every text with every other doesn't scale, so texts are compared
only if they share a key. The keys are chosen so that no pair within the
allowed number of edits is missed: a text cut into one part more than edits
are allowed has a part that no edit touches. An edit inserts, deletes or
replaces one character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir

#: Edits that two registrations may differ by, in name and phone together.
MAX_EDITS = 2


def _parts(text: str, places: list[tuple[int, int, int, int]]) -> Column:
    """For each (parts, part, less, shift): that part of a text shorter by `less`, as it would stand in `text` if moved by `shift`.

    A part is named by the shorter text's length, its own number and its
    characters; NULL if it would stand outside.
    """
    fields = ("parts", "part", "less", "shift")
    table = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, place, strict=True)]) for place in places])

    def piece(at: Column) -> Column:
        length = F.length(text) - at["less"]
        start, end = (F.floor(length * (at["part"] + i) / at["parts"]).cast("int") for i in (0, 1))
        found = F.struct(length.alias("length"), at["part"].alias("part"), F.substring(text, start + at["shift"] + 1, end - start).alias("piece"))
        return F.when((length >= 0) & (start + at["shift"] >= 0), found)

    return F.transform(table, piece)


def _own_parts(text: str, edits: int) -> Column:
    """The parts under which a text is filed."""
    return _parts(text, [(edits + 1, i, 0, 0) for i in range(edits + 1)])


def _wanted_parts(text: str, edits: int, shorter: range) -> Column:
    """The parts of texts that are `shorter` by so many characters under which a close one is filed.

    Before the untouched part there are at most as many edits as parts, and
    likewise after it, which leaves few places where it can stand.
    """
    return _parts(text, [(edits + 1, i, less, shift) for less in shorter for i in range(edits + 1)
                         for shift in range(-i, i + 1) if abs(less - shift) <= edits - i])


def close_pairs(people: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids in `people` (id, name, phone) with at most `MAX_EDITS` edits in name and phone together.

    Either the phones are equal, or the names are, or each has one edit. The
    equal one belongs to the key, so that neither a common name nor a phone
    that many share brings all its people together.

    A person has dozens of keys, which Spark's size estimate doesn't see, so
    the joins are told to shuffle instead of sending one side to every task.
    """
    near, far = range(2), range(-1, 2)
    key = lambda kind, same, parts: F.transform(parts, lambda p: F.when(p.isNotNull(), F.xxhash64(F.lit(kind), same, p)))
    both = lambda names, phones: F.flatten(F.transform(names, lambda n: F.transform(phones, lambda p: F.when(n.isNotNull() & p.isNotNull(), F.xxhash64(F.lit("both"), n, p)))))
    filed = F.concat(key("phone", "name", _own_parts("phone", 2)), key("name", "phone", _own_parts("name", 2)),
                     both(_own_parts("name", 1), _own_parts("phone", 1)))
    wanted = F.concat(key("phone", "name", _wanted_parts("phone", 2, range(3))), key("name", "phone", _wanted_parts("name", 2, range(3))),
                      both(_wanted_parts("name", 1, near), _wanted_parts("phone", 1, far)))
    side = lambda keys, name: people.select(F.col("id").alias(name), F.explode(F.array_distinct(keys)).alias("key")).where("key is not null")
    candidates = side(filed, "a").join(side(wanted, "b").hint("merge"), "key").where("a <> b").select("a", "b").distinct()
    text = lambda name: people.select(F.col("id").alias(name), F.col("name").alias(f"name_{name}"), F.col("phone").alias(f"phone_{name}"))
    edits = [F.levenshtein(f"{c}_a", f"{c}_b", MAX_EDITS) for c in ("name", "phone")]
    compared = candidates.join(text("a").hint("merge"), "a").join(text("b").hint("merge"), "b")
    return compared.where((edits[0] >= 0) & (edits[1] >= 0) & (edits[0] + edits[1] <= MAX_EDITS)).select("a", "b")


def linked_groups(links: DataFrame) -> DataFrame:
    """Rows (id, master) for each id in `links` (a, b): the smallest id that links lead to.

    Each pass takes over the smallest master among the neighbours, then the
    master's own, so long chains shrink fast. Passes are checkpointed.
    """
    use_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found, total = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("master")).checkpoint(), None
    while True:
        now = found.agg(F.sum(F.col("master").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return found
        total = now
        near = edges.join(found, edges["b"] == found["id"]).groupBy(F.col("a").alias("id")).agg(F.min("master").alias("near"))
        step = found.join(near, "id").select("id", F.least("master", "near").alias("master"))
        beyond = step.select(F.col("id").alias("master"), F.col("master").alias("next"))
        found = step.join(beyond, "master").select("id", F.col("next").alias("master")).checkpoint()


def same_people(people: DataFrame) -> DataFrame:
    """Rows (id, master) for the rows of `people` (id, name, phone) that are registered more than once.

    Names are compared in lower case without white space, phones by their
    digits; rows where nothing is left of either are like no other.
    """
    clean = people.select("id", F.regexp_replace(F.lower("name"), r"(?U)\s+", "").alias("name"), F.regexp_replace("phone", "[^0-9]", "").alias("phone"))
    clean = clean.where("name <> '' and phone <> ''")
    distinct = clean.groupBy("name", "phone").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    groups = linked_groups(close_pairs(distinct))
    told = distinct.join(groups, "id", "left").where("copies > 1 or master is not null")
    return clean.join(told.select("name", "phone", F.coalesce("master", "id").alias("master")), ["name", "phone"]).select("id", "master")


def nearest_names(names: DataFrame, directory: DataFrame) -> DataFrame:
    """For each of the distinct `names` (name), the name in `directory` (name) that needs the fewest edits.

    Returns name, match and edits; of equally near ones the first by code
    points matches. Case and white space at the ends don't count. Names are
    looked up by pairs of neighbouring letters. Where the best name found so
    could be beaten by one without a common pair, single letters are looked
    up too, and of the names without any common letter, which differ by the
    longer one's length, the first of each length is enough.
    """
    plain = F.regexp_replace(F.lower("name"), r"(?U)^\s+|\s+$", "")
    asked, known = names.select("name", plain.alias("plain")), directory.where("name is not null").select("name", plain.alias("plain")).distinct()

    def pieces(df: DataFrame, size: int, name: str) -> DataFrame:
        padded = F.concat(F.lit("\u0001"), "plain", F.lit("\u0001")) if size == 2 else F.col("plain")
        cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))), lambda i: F.substring(padded, i, F.lit(size)))
        return df.select(F.col("name").alias(name), F.col("plain").alias(f"plain_{name}"), F.explode(F.array_distinct(cut)).alias("piece"))

    def best(pairs: DataFrame) -> DataFrame:
        near = F.struct(F.levenshtein("plain_asked", "plain_match").alias("edits"), F.col("match"))
        return pairs.groupBy("asked").agg(F.min(near).alias("best"), F.first("plain_asked").alias("plain"))

    shared = lambda some, size: pieces(some, size, "asked").join(pieces(known, size, "match"), "piece").drop("piece").distinct()
    first = asked.join(best(shared(asked, 2)).select(F.col("asked").alias("name"), "best"), "name", "left")
    # Without a common pair, one edit explains two pairs at most, and a name has one more than letters.
    unsure = F.coalesce(2 * F.col("best.edits") > F.length("plain"), F.lit(True))
    rest = first.where(unsure).select("name", "plain")
    lengths = known.groupBy(F.length("plain")).agg(F.min(F.struct("name", "plain")).alias("known")).agg(F.collect_list("known").alias("known"))
    others = rest.join(F.broadcast(lengths)).select(F.col("name").alias("asked"), F.col("plain").alias("plain_asked"), F.explode("known").alias("known"))
    others = others.select("asked", "plain_asked", F.col("known.name").alias("match"), F.col("known.plain").alias("plain_match"))
    second = best(shared(rest, 1).unionByName(others)).select(F.col("asked").alias("name"), "best")
    every = first.where(F.col("best").isNotNull()).select("name", "best").unionByName(second)
    return every.groupBy("name").agg(F.min("best").alias("best")).select("name", F.col("best.match").alias("match"), F.col("best.edits").alias("edits"))
