"""Chat requests in batch: question and history, prompts, generation, scoring.

Turns are grouped per request (exact repeat rows count once) and ordered
by turn.  The last message is the question whatever its role; the history
is everything before it.  Language models are user-supplied batch
callables (list of message lists -> list of strings) run with
``mapInPandas``, only on the rows that need them; the built-in offline
generator is deterministic and only exercises the data flow.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.retrieval.tickets import TOKEN

DEFAULT_TEMPLATE = "Context:\n{context}"
REWRITE_INSTRUCTION = ("Rewrite the last user question as a standalone search query, "
                       "using the conversation for missing details.")
MESSAGE = "struct<role:string,content:string>"

Generator = Callable[[list], list]


def offline_generator(prompts: list) -> list:
    """Deterministic stand-in model.

    For a rewrite prompt it joins the last earlier user message with the
    question; for an answer prompt it returns the first context passage,
    else the question.
    """
    out = []
    for messages in prompts:
        msgs = [(m["role"], m["content"] or "") for m in messages]
        system = msgs[0][1] if msgs and msgs[0][0] == "system" else ""
        question = msgs[-1][1] if msgs else ""
        if system == REWRITE_INSTRUCTION:
            earlier = [c for r, c in msgs[1:-1] if r == "user"]
            out.append((earlier[-1] + " " + question).strip() if earlier else question)
        elif "Passage: " in system:
            passage = system.split("Passage: ", 1)[1].split("\n", 1)[0]
            out.append(passage)
        else:
            out.append(question)
    return out


def conversations(turns: DataFrame) -> DataFrame:
    """Per request: question, its role, and the history as (role, content) structs."""
    distinct = turns.select("request_id", "turn", "role", "content").distinct()
    grouped = distinct.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "content"))).alias("_m"))
    last = F.element_at("_m", -1)
    history = F.transform(F.slice("_m", 1, F.size("_m") - 1),
                          lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return grouped.select("request_id", last["content"].alias("question"), last["role"].alias("question_role"),
                          history.alias("history"))


def filtered_history(history: Column) -> Column:
    """Only user and assistant messages, in order."""
    return F.filter(history, lambda m: m["role"].isin("user", "assistant"))


def generate(df: DataFrame, messages_col: str, out_col: str, generator: Generator | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """One generator call per row's message list, batched per Arrow batch."""
    generator = generator or offline_generator
    keep = keep or [c for c in df.columns if c != messages_col]
    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1] + f",{out_col}:string"

    def run(batches):
        for pdf in batches:
            prompts = [list(m) if m is not None else [] for m in pdf[messages_col]]
            answers = generator(prompts)
            out = pdf[keep].copy()
            out[out_col] = [a if a is not None else "" for a in answers]
            yield out

    return df.select(*keep, messages_col).mapInPandas(run, schema)


def retrieval_queries(convs: DataFrame, generator: Generator | None = None) -> DataFrame:
    """The search query per request; only requests with history call the generator."""
    rewritten = F.size("history") > 0
    direct = convs.where(~rewritten).select("request_id", F.lit(False).alias("rewritten"),
                                            F.col("question").alias("query"))
    prompts = convs.where(rewritten).select("request_id", F.concat(
        F.array(F.struct(F.lit("system").alias("role"), F.lit(REWRITE_INSTRUCTION).alias("content"))),
        F.col("history"),
        F.array(F.struct(F.lit("user").alias("role"), F.col("question").alias("content")))).alias("_prompt"))
    generated = generate(prompts, "_prompt", "query", generator, ["request_id"]).select(
        "request_id", F.lit(True).alias("rewritten"), "query")
    return direct.unionByName(generated)


def assemble_prompts(convs: DataFrame, context: Column | None = None,
                     template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """System message with the context, then filtered history, then the question as user."""
    ctx = F.coalesce(context if context is not None else F.lit(""), F.lit(""))
    system = F.struct(F.lit("system").alias("role"),
                      F.replace(F.lit(template), F.lit("{context}"), ctx).alias("content"))
    question = F.struct(F.lit("user").alias("role"), F.col("question").alias("content"))
    return convs.select("request_id", F.concat(F.array(system), filtered_history(F.col("history")),
                                               F.array(question)).alias("messages"))


def nfkc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def token_set(text: Column) -> Column:
    """Distinct lower-cased letter/digit runs after NFKC normalisation."""
    normalized = F.pandas_udf(nfkc, "string")(text)
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(normalized), F.lit(TOKEN), 0))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def evaluate_answers(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Token-set F1 of the latest non-NULL logged response against the expected one."""
    latest = (responses.where(F.col("response").isNotNull()).groupBy("request_id")
              .agg(F.max_by("response", "attempt").alias("response")))
    joined = cases.join(latest, "request_id", "left")
    scored = joined.select("request_id", F.col("response").isNotNull().alias("answered"),
                           token_set(F.col("response")).alias("_r"), token_set(F.col("expected_response")).alias("_e"))
    shared = F.size(F.array_intersect("_r", "_e"))
    total = F.size("_r") + F.size("_e")
    f1 = F.when(F.col("answered") & (shared > 0), 2.0 * shared / total).otherwise(0.0)
    return scored.select("request_id", "answered", f1.alias("token_f1"))
