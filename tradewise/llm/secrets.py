"""Secret scanning: a random forest tells secrets from strings that look like them.

Every long unbroken string is a candidate, and so is whatever is assigned to the name
of a credential. The forest judges it by its length, its
character transitions, how much of it dictionary words cover, its path and the
words beside it. It learns from labelled findings; where nobody has labelled any,
strings assigned to a credential name stand in for confirmed secrets.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.hidden_markov import word_counts
from tradewise.llm.texts import map_texts, read_table, stored

CANDIDATES = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}").finditer
SHORTEST = 16
# Names that are assigned the rest of a string, as in API_KEY=...; a closing = is padding.
NAMED = re.compile(r"(?:[A-Za-z_-][A-Za-z0-9_.-]*=)+(?=[^=])").match
BESIDE = 40
# Names of credentials and of harmless digests, as parts of the words before a candidate.
CREDENTIAL = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))", re.I)
HARMLESS = re.compile(r"sha\d|md5|hash|digest|checksum|commit|uuid|example|sample|test|dummy", re.I)
ASSIGNED = re.compile(r"""(?:[=:]>?\s*["'`]?|PRIVATE KEY(?: BLOCK)?-----(?:\s|\\n)+)$""")
# A private key: its header, then lines of the key, the last of which can be short. Line ends may be written as \n.
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s|\\n)+"
    r"((?:[A-Za-z-]+: [^\n\\]*(?:\s|\\n)+)*[A-Za-z0-9+/=]{16,}(?:(?:\s|\\n)+[A-Za-z0-9+/=]{16,})*"
    r"(?:(?:\s|\\n)+[A-Za-z0-9+/=]{1,15}(?=(?:\s|\\n)*-----END))?)").finditer
# Published formats of access keys: AWS, GitHub, Slack, Google and Stripe.
KNOWN = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opusr]_[0-9A-Za-z]{36,}|xox[abprs]-[0-9A-Za-z-]{10,}"
                   r"|AIza[0-9A-Za-z_-]{35}|[rs]k_live_[0-9A-Za-z]{16,}").fullmatch
SIGNS = re.compile(r"[=:]+>?\s*").finditer
# The name before such a sign, and whether it is a parameter of a URL.
CREDENTIAL_NAME = re.compile(rf"""([?&]|&amp;)?[\w.-]*(?:{CREDENTIAL.pattern})[\w.-]*[\\"'`\])]*\s*$""", re.I).search
# What is assigned: all between quotes, or up to white space without closing punctuation.
QUOTED = re.compile(r"""(["'`])((?:\\.|(?!\1)[^\\\n])+)\1""").match
UNQUOTED = re.compile(r"""\S*[^\s"'`,;)\]}>]""").match
PARAMETER = re.compile(r"""[^\s&#]*[^\s&#"'`,;)\]}>]""").match
# A dictionary word makes up at least this share of all tokens, which bounds the dictionary.
COMMON = 1e-4
# The forest is fitted on at most this many findings of each label.
MOST_FINDINGS = 10_000
TREES = 30

FEATURES = ("length", "changes", "digits", "variety", "covered", "separators", "path_harmless",
            "credential_before", "harmless_before", "assigned")
FOUND = "start int, length int, " + ", ".join(f"{f} double" for f in FEATURES if f != "length") + ", known double"


def kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def coverage(string: str, dictionary: frozenset[str], longest: int) -> float:
    """The share of a string that dictionary words of three letters or more cover, left to right."""
    low, at, covered = string.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(longest, len(low) - at), 2, -1) if low[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def long_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every long unbroken string in a text, in order.

    A name and what is assigned to it are two strings, unless the latter is too short.
    """
    for match in CANDIDATES(text):
        start, end = match.span()
        name = NAMED(text, start, end)
        if name and end - name.end() >= SHORTEST:
            if name.end() - start > SHORTEST:
                yield start, name.end() - 1
            start = name.end()
        yield start, end


def credential_values(text: str) -> list[tuple[int, int]]:
    """Start and end of what is assigned to names of credentials, whatever its length and characters.

    A value inside another one splits it in two. The lines of a private key are one value.
    """
    keys = [match.span(1) for match in PRIVATE_KEY(text)] if "PRIVATE KEY" in text else []
    found = []
    for sign in SIGNS(text):
        name = CREDENTIAL_NAME(text, max(0, sign.start() - BESIDE), sign.start())
        if not name:
            continue
        quoted = QUOTED(text, sign.end())
        value = quoted or (PARAMETER if name[1] else UNQUOTED)(text, sign.end())
        if value:
            start, end = value.span(2 if quoted else 0)
            if found and found[-1][1] > start:
                end = max(end, found[-1][1])
                found[-1] = found[-1][0], start
            found.append((start, end))
    if keys:
        found = sorted(keys + [(a, b) for a, b in found if all(b <= start or a >= end for start, end in keys)])
    return found


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order and without overlaps."""
    values = credential_values(text)
    starts, others = [start for start, _ in values], []
    for start, end in long_strings(text):
        i = bisect(starts, start)
        if i and values[i - 1][1] > start:
            continue
        if i < len(values):
            end = min(end, starts[i])
        if end - start >= SHORTEST:
            others.append((start, end))
    return sorted(values + others)


def describe(text: str, dictionary: frozenset[str], longest: int) -> list[tuple]:
    """Place and features of every candidate in a text, but for what its path tells."""
    found = []
    for start, end in places(text):
        string, before = text[start:end], text[max(0, start - BESIDE):start]
        kinds = list(map(kind, string))
        n = len(string)
        found.append((
            start, n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count(0) / n,
            len(set(string)) / min(n, 64), coverage(string, dictionary, longest),
            sum(map(string.count, "/.-_")) / n, 0.0, float(bool(CREDENTIAL.search(before))),
            float(bool(HARMLESS.search(before))), float(bool(ASSIGNED.search(before))), float(bool(KNOWN(string)))))
    return found


def common_words(docs: DataFrame) -> frozenset[str]:
    """Words of three letters or more that are frequent in the whole corpus."""
    counts = word_counts(docs).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = counts.where(F.col("n") >= COMMON * total).select("word").collect()
    counts.unpersist()
    return frozenset(w for r in words if (w := bytes(r["word"]).decode()).isalpha() and len(w) > 2)


def candidates(docs: DataFrame, dictionary: frozenset[str], path_col: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, a hash of the text, its place (in characters) and its features."""
    longest = max(map(len, dictionary), default=0)
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    listed = map_texts(docs.select("doc_id", path.alias("path"), F.xxhash64("text").alias("text_hash"), "text"),
                       lambda: lambda text: ([dict(zip(NAMES, f)) for f in describe(text, dictionary, longest)],),
                       f"found array<struct<{FOUND.replace(' int', ': int').replace(' double', ': double')}>>")
    harmless = F.coalesce(F.col("path").rlike(f"(?i){HARMLESS.pattern}"), F.lit(False)).cast("double")
    return listed.select("doc_id", "path", "text_hash", F.explode("found").alias("f")).select(
        "doc_id", "path", "text_hash", "f.*").withColumn("path_harmless", harmless).drop("path")


NAMES = tuple(part.split()[0] for part in FOUND.split(", "))


def presumed_labels(found: DataFrame) -> DataFrame:
    """Label findings by their surroundings where no reviewed labels exist.

    ``is_secret`` is 1 for a string that is assigned to a credential name, or follows the
    header of a private key, and mixes letters and digits; also for one in a published
    key format. Each finding comes a second time without its surroundings,
    so the forest has to learn what secrets look like by themselves.
    """
    secret = ((F.col("credential_before") + F.col("assigned") == 2) & (F.col("harmless_before") == 0)
              & (F.col("digits") > 0) & (F.col("digits") < 1)) | (F.col("known") == 1)
    labelled = found.withColumn("is_secret", secret.cast("double"))
    blank = {c: F.lit(0.0) for c in ("credential_before", "harmless_before", "assigned")}
    return labelled.unionByName(labelled.withColumns(blank))


def with_probability(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``probability`` of being a secret, from a forest fitted to labelled findings.

    The fit uses at most ``MOST_FINDINGS`` rows of each label, drawn by hash. If all
    labels agree there is nothing to learn, and every finding gets that label.
    """
    drawn = [labelled.where(F.col("is_secret") == label).orderBy(F.xxhash64("doc_id", "start", "assigned"))
             .limit(MOST_FINDINGS) for label in (0, 1)]
    sample = stored(drawn[0].unionByName(drawn[1]), "labelled-findings")
    labels = [r[0] for r in sample.select("is_secret").distinct().collect()]
    if len(labels) < 2:
        return found.withColumn("probability", F.lit(float(labels[0]) if labels else 0.0))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=TREES, maxDepth=6, seed=1)
    model = forest.fit(vector.transform(sample))
    return model.transform(vector.transform(found)).withColumn(
        "probability", vector_to_array("probability")[1])


def secrets(docs: DataFrame, path_col: str | None = None, labelled: DataFrame | None = None,
            least: float = 0.5) -> DataFrame:
    """(doc_id, text_hash, start, length, probability, is_secret) of every candidate in the documents.

    ``labelled`` holds reviewed findings: the columns of ``candidates`` and
    ``is_secret`` (0 or 1). Null and blank texts have no candidates; repeated rows
    are scanned one by one.
    """
    found = stored(candidates(docs, common_words(docs), path_col), "secret-candidates")
    judged = with_probability(found, presumed_labels(found) if labelled is None else labelled)
    return judged.select("doc_id", "text_hash", "start", "length", "probability",
                         (F.col("probability") >= least).alias("is_secret"))


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``found`` replaced by a mark.

    Places hold for the rows with the same doc_id, null included, and the same text.
    A null text stays null. The places are stored first: Spark then knows their size,
    and need not shuffle all texts for a few of them.
    """
    places = stored(found.where("is_secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_places")), "secret-places")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "_places", start,
        lambda done, p: F.struct(
            F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, p["start"] - done["at"]),
                     F.lit(mark)).alias("text"), (p["start"] + p["length"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return docs.join(places, same, "left").withColumn(
        "text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate of the documents and whether it is a secret; their source is the path."""
    return secrets(read_table(spark, base_dir, "documents").select("doc_id", "source", "text"), "source")
