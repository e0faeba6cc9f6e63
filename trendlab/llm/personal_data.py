"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
follow fixed patterns. Other spans that look like a national phone number or a
credential are candidates: simple labelers (shape, a gazetteer of known
beginnings, cue words, context) vote on each, expectation maximisation
estimates from the votes alone how reliable each labeler is, and a naive Bayes
classifier trained on the resulting probabilities decides. Everything is a
Spark SQL expression; the model is learnt from the shares of vote patterns over
all texts, so a span is judged alike in small and in large corpora.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.storage import new_run_dir, write_parquet

KINDS = ("email", "ip", "card", "phone", "secret")
# Each starts only where a run of its characters starts or the last match ended, so long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL_PHONE = r"(?<![0-9A-Za-z.,/+(-])\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9A-Za-z]|[.,/-][0-9])"
CREDENTIAL = r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[A-Za-z0-9_/+=-]{16,}+"
# Words that announce personal data, in the languages of the corpus.
CUES = (
    r"(?i)\b(phone|tel|telephone|mobile|call|fax|telefon|handy|anruf|téléphone|portable|teléfono|móvil|"
    r"password|passwd|pwd|passwort|contraseña|secret|token|api.?key|access.?key|credential)\b"
)
# How the credentials of well-known services begin.
CREDENTIAL_BEGINNINGS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "glpat-", "sk-", "sk_live_", "pk_live_", "xoxb-", "xoxp-", "eyJ")
LABELERS = ("shape", "gazetteer", "cue", "assigned", "varied", "few")
EM_STEPS = 30
# Before any data is seen, a labeler votes for four in five true spans and for one in five others.
PRIOR_HIT, PRIOR_FALSE = 0.8, 0.2
# All candidates together weigh as much as EVIDENCE spans and what is assumed beforehand as much as ASSUMED,
# whatever the size of the corpus, so that a span is judged alike in small and large ones.
EVIDENCE, ASSUMED = 100.0, 40.0


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Matches of ``pattern``, leftmost first: kind, start, end (code points), value and the text before."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"),
            F.right(piece["gap"], F.lit(40)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    # The piece after the last match has no value.
    matched = F.filter(pieces, lambda p: p["value"].isNotNull())
    return F.aggregate(matched, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fixed_spans(text: Column) -> Column:
    # A part too long for a whole number is above 255 as well.
    parts_fit = lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)
    found = [
        F.when(text.contains("@"), _spans(text, EMAIL, "email")),
        F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_spans(text, IP, "ip"), parts_fit)),
        F.when(
            text.rlike(r"[0-9][\x20-]?[0-9]"),
            F.filter(_spans(text, CARD, "card"), lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        ),
        F.when(text.contains("+"), F.filter(_spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15))),
    ]
    return F.concat(*[F.coalesce(spans, F.array()) for spans in found])


def _further_spans(text: Column) -> Column:
    found = [_spans(text, NATIONAL_PHONE, "phone"), _spans(text, CREDENTIAL, "secret")]
    return F.when(text.rlike("[0-9]"), F.concat(*found)).otherwise(F.array())


def _votes(span: Column, count: Column) -> Column:
    """One 0 or 1 per labeler; null where a labeler has nothing to say of such a span."""
    secret = span["kind"] == "secret"
    votes = (
        F.when(secret, span["value"].rlike("^[0-9a-fA-F]{16,}$|[0-9].*[a-z].*[A-Z]|[A-Z].*[a-z].*[0-9]")).otherwise(F.length(_digits(span["value"])).between(9, 15)),
        F.when(secret & reduce(lambda a, b: a | b, [span["value"].startswith(x) for x in CREDENTIAL_BEGINNINGS]), True),
        span["before"].rlike(CUES),
        F.when(secret, span["before"].rlike(r"""[:=]\s*["']?$""")),
        F.size(F.array_distinct(F.split(span["value"], ""))) >= 6,
        count <= 20,
    )
    return F.array(*[v.cast("int") for v in votes])


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def _labeler_model(patterns: DataFrame) -> DataFrame:
    """One row with the labelers' reliabilities, by expectation maximisation over the counted vote patterns.

    There are at most 3 ** 6 patterns, gathered into one array; ``hit`` and
    ``false`` are each labeler's chance of a vote on true and on other spans.
    """
    n = len(LABELERS)
    start = F.struct(
        F.lit(0.5).alias("prior"), F.array(*[F.lit(PRIOR_HIT)] * n).alias("hit"), F.array(*[F.lit(PRIOR_FALSE)] * n).alias("false")
    )

    def step(model: Column, _: Column) -> Column:
        weighed = F.transform("patterns", lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * _chance(p["votes"], model)).alias("true")))
        total = lambda value: F.aggregate(weighed, F.lit(0.0), lambda s, p: s + F.coalesce(value(p), F.lit(0.0)))
        voted = lambda p, i: F.when(p["votes"][i].isNotNull(), F.lit(1.0))
        rate = lambda weight, i, assumed: (total(lambda p: weight(p) * p["votes"][i]) + ASSUMED * assumed) / (total(lambda p: weight(p) * voted(p, i)) + ASSUMED)
        true, other = (lambda p: p["true"]), (lambda p: p["n"] - p["true"])
        hit, false = [rate(true, i, PRIOR_HIT) for i in range(n)], [rate(other, i, PRIOR_FALSE) for i in range(n)]
        prior = (total(true) + ASSUMED / 2) / (total(lambda p: p["n"]) + ASSUMED)
        return F.struct(prior.alias("prior"), F.array(*hit).alias("hit"), F.array(*false).alias("false"))

    gathered = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    return gathered.select(F.aggregate(F.sequence(F.lit(1), F.lit(EM_STEPS)), start, step).alias("model"))


def _chance(votes: Column, model: Column) -> Column:
    """Probability that a span with these votes is personal data."""
    odds = reduce(
        lambda a, b: a + b,
        [
            F.when(votes[i] == 1, F.log(model["hit"][i] / model["false"][i]))
            .when(votes[i] == 0, F.log((F.lit(1.0) - model["hit"][i]) / (F.lit(1.0) - model["false"][i])))
            .otherwise(0.0)
            for i in range(len(LABELERS))
        ],
        _logit(model["prior"]),
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _features(span: Column, votes: Column) -> Column:
    """What the final classifier sees of a span: its votes, kind, length and share of digits, as a bounded set of names."""
    share = F.floor(F.length(_digits(span["value"])) * 4 / F.length(span["value"]))
    named = [F.when(votes[i].isNotNull(), F.concat(F.lit(f"{name}="), votes[i].cast("string"))) for i, name in enumerate(LABELERS)]
    return F.array_compact(F.array(
        *named,
        F.concat(F.lit("length "), F.least(F.lit(8), F.floor(F.log2(F.length(span["value"])))).cast("string")),
        F.concat(F.lit("digits "), span["kind"], share.cast("string")),
    ))


def find_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.9) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns per row ``doc_id`` and ``spans``, an array of ``kind``, ``start``,
    ``end`` (code points, end exclusive) and ``fixed`` (found by a fixed
    pattern), ordered by start and then by kind. Spans found by a fixed
    pattern are always kept; a candidate is added if it overlaps none of them
    and the classifier gives it at least ``threshold``. A null or empty text
    has no spans; repeated rows are each returned.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("id"), _fixed_spans(whole).alias("fixed"), _further_spans(whole).alias("further"))
    free = F.filter("further", lambda s: ~F.exists("fixed", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    # The texts are read once; what follows works on the spans alone.
    stored = write_parquet(found.withColumn("further", free), new_run_dir(docs.sparkSession, "personal-data"))
    voted = F.transform("further", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _votes(s, F.size("further")).alias("votes"), s["value"].alias("value")))
    featured = F.transform("further", lambda s: s.withField("features", _features(s, s["votes"])).dropFields("value"))
    spans = stored.select("id", "fixed", voted.alias("further")).select("id", "fixed", featured.alias("further"))
    each = spans.select(F.explode("further").alias("s")).groupBy("s.votes", "s.features").agg(F.count(F.lit(1)).alias("n"))
    # Each model below is one row, whatever the number of spans.
    scale = each.agg((EVIDENCE / F.sum("n")).alias("scale"))
    each = each.join(F.broadcast(scale)).select("votes", "features", (F.col("n") * F.col("scale")).alias("n"))
    model = _labeler_model(each.groupBy("votes").agg(F.sum("n").alias("n")))
    judged = each.join(F.broadcast(model)).withColumn("true", F.col("n") * _chance(F.col("votes"), F.col("model")))
    weights = (
        judged.select("n", "true", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("true").alias("true"), F.sum("n").alias("n"))
    )
    totals = judged.agg(F.sum("true").alias("all_true"), F.sum("n").alias("all_n"))
    # Of votes the labelers' assumed reliability is known beforehand; other features tell nothing until the data say so.
    assumed = lambda yes, no: F.when(F.endswith("feature", F.lit("=1")), yes).when(F.endswith("feature", F.lit("=0")), no).otherwise(F.col("n") / F.col("all_n"))
    among = lambda count, all_, yes: (count + ASSUMED * assumed(yes, 1 - yes)) / (all_ + ASSUMED)
    true, other = (F.col("true"), F.col("all_true")), (F.col("n") - F.col("true"), F.col("all_n") - F.col("all_true"))
    ratio = F.log(among(*true, PRIOR_HIT) / among(*other, PRIOR_FALSE))
    classifier = (
        weights.join(F.broadcast(totals))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("feature", ratio))).alias("weight"),
            F.first(F.log((F.col("all_true") + ASSUMED / 2) / (F.col("all_n") - F.col("all_true") + ASSUMED / 2))).alias("bias"),
        )
    )
    odds = lambda s: F.aggregate(s["features"], F.col("bias"), lambda total, f: total + F.coalesce(F.try_element_at("weight", f), F.lit(0.0)))
    least = _logit(F.lit(float(threshold)))
    result = lambda column, fixed: F.transform(
        column, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
                                   s["kind"].alias("kind"), s["end"].alias("end"), F.lit(fixed).alias("fixed"))
    )
    added = F.filter("further", lambda s: odds(s) >= least)
    ordered = F.sort_array(F.concat(result("fixed", True), result(added, False)))
    return spans.join(F.broadcast(classifier)).select(
        F.col("id").alias(doc_id), F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["fixed"].alias("fixed"))).alias("spans")
    )
