"""Retrieval jobs: k-NN search, contexts, prompts, cited answers, BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import fill_template, is_blank, source_url as source_url_col
from parley.operators import retrieval as R
from parley.operators.keyword_index import index_entries, update_index
from parley.operators.models import EncoderFactory, ModelFactory, complete, embed_column
from parley.operators.search import bm25_top_k
from parley.operators.vectors import (approx_top_k_neighbors, latest_vectors,
                                      top_k_neighbors, with_vectors)
from parley.session import cut_lineage, new_work_path, path_exists
from parley.sources.tables import read_table

QUESTION_ENCODER = "enc-v2"
PROMPT_TEMPLATE = "Answer from these passages.\n\n{context}\n\nQuestion: {question}"
QUESTION_TEMPLATE = "Write one question that this passage answers, in a reader's words:\n\n{passage}"
RESTATE_TEMPLATE = ("Earlier questions of this chat:\n{earlier}\n\n"
                    "Restate the last question so that it stands alone: {question}")


def question_vectors(spark: SparkSession, base: str, model: str = QUESTION_ENCODER) -> DataFrame:
    """Questions that have a cached vector, with their effective k."""
    questions = read_table(spark, base, "rag_questions").select("question_id", "text", "k")
    vectors = latest_vectors(read_table(spark, base, "embedding_cache"), model, texts=questions)
    return with_vectors(questions, "text", vectors).withColumn("k_eff", R.effective_k())


def index_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Index chunks that have a vector."""
    return read_table(spark, base, "chunk_index").where(F.col("embedding").isNotNull())


def _as_hits(neighbors: DataFrame) -> DataFrame:
    return neighbors.select(F.col("qid").alias("question_id"), "rank",
                            F.col("cid").alias("chunk_id"), F.col("score").alias("distance"))


def knn_join(spark: SparkSession, base: str) -> DataFrame:
    """For every question, its k nearest chunks by squared Euclidean distance."""
    found = top_k_neighbors(question_vectors(spark, base), index_chunks(spark, base), "k_eff",
                            query_id="question_id", cand_id="chunk_id")
    return _as_hits(found)


def approx_knn_join(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Approximate 3 nearest chunks of every question (inverted-file index)."""
    found = approx_top_k_neighbors(question_vectors(spark, base), index_chunks(spark, base), k,
                                   query_id="question_id", cand_id="chunk_id")
    return _as_hits(found)


def similarity_top_k(spark: SparkSession, base: str, question: str | None = None,
                     k: int = 3) -> DataFrame:
    """The best k chunks for one question text.

    Without ``question``, the question with the smallest id among those with a
    cached vector is used.
    """
    qv = question_vectors(spark, base)
    if question is None:
        qv = qv.orderBy("question_id").limit(1)
    else:
        qv = qv.where(F.col("text") == F.lit(question)).limit(1)
    found = top_k_neighbors(qv, index_chunks(spark, base), k, query_id="question_id",
                            cand_id="chunk_id")
    return _as_hits(found).select("rank", "chunk_id", "distance")


def hits_with_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-chunk hits with each chunk's text and source path."""
    return knn_join(spark, base).join(chunk_texts(spark, base), "chunk_id")


def chunk_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every chunk's text and source path."""
    return read_table(spark, base, "chunk_index").select("chunk_id", "text", "source")


def stuff_context(spark: SparkSession, base: str) -> DataFrame:
    """Each question's retrieved chunk texts in rank order, as one context."""
    return R.stuff_context(hits_with_chunks(spark, base))


def source_url(spark: SparkSession, base: str) -> DataFrame:
    """Public documentation link of every chunk's stored path."""
    return read_table(spark, base, "chunk_index").select("chunk_id", source_url_col("source")
                                                         .alias("url"))


def render_prompt(spark: SparkSession, base: str, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Fill the answer template with each question's context and text."""
    contexts = stuff_context(spark, base)
    questions = read_table(spark, base, "rag_questions").select("question_id", "text")
    joined = contexts.join(questions, "question_id")
    return joined.select("question_id", fill_template(template, {
        "context": F.col("context"), "question": F.col("text")}).alias("prompt"))


def rag_answer(spark: SparkSession, base: str, model: ModelFactory | None = None,
               template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Answer each question from its nearest chunks and cite the sources.

    One model call per question with text; a question without a vector is
    answered with an empty context and gets no citations.
    """
    model = model or ModelFactory()
    # Read for the contexts and for the citations; stored without the chunks' texts, which many questions share.
    hits, chunks = cut_lineage(knn_join(spark, base)), chunk_texts(spark, base)
    contexts = R.stuff_context(hits.join(chunks, "chunk_id"))
    questions = read_table(spark, base, "rag_questions").where(F.col("text").isNotNull()) \
        .select("question_id", "text")
    prompts = questions.join(contexts, "question_id", "left").select(
        "question_id", fill_template(template, {
            "context": F.coalesce(F.col("context"), F.lit("")),
            "question": F.col("text")}).alias("prompt"))
    answered = complete(prompts, "prompt", model, out_col="answer")
    cited = R.cite_sources(answered, hits.join(chunks, "chunk_id").select("question_id", "rank", "source"))
    return cited.select("question_id", "answer", "cited", "urls", "error")


def session_memory(spark: SparkSession, base: str, max_earlier: int | None = None
                   ) -> DataFrame:
    """Each question with the earlier question texts of its session, oldest first.

    ``max_earlier`` keeps only the last that many (a bounded window frame, so
    memory no longer grows with the session's length).
    """
    from pyspark.sql import Window
    start = Window.unboundedPreceding if max_earlier is None else -int(max_earlier)
    w = (Window.partitionBy("session_id").orderBy("asked_at", "question_id")
         .rowsBetween(start, -1))
    q = read_table(spark, base, "rag_questions")
    earlier = F.collect_list(F.struct(F.col("text").alias("t"))).over(w)
    return q.select("question_id", "session_id",
                    F.transform(earlier, lambda s: s["t"]).alias("earlier"))


def conversational_rag(spark: SparkSession, base: str, model: ModelFactory | None = None,
                       encoder: EncoderFactory | None = None,
                       template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Answer questions in chat sessions, restating follow-ups before retrieval.

    A question with earlier questions in its session is first restated as a
    stand-alone question by the model (one call), then retrieved and answered
    like ``rag_answer``.  First questions of a session are used as they are.
    Questions and chunks are compared by vectors of ``encoder`` only: stored
    ones where it made them, else new ones, one call per text.
    """
    model = model or ModelFactory()
    encoder = encoder or EncoderFactory()
    questions = read_table(spark, base, "rag_questions").where(~is_blank("text"))
    memory = session_memory(spark, base).select("question_id", "earlier")
    with_memory = questions.join(memory, "question_id")
    needs = F.size(F.filter("earlier", lambda t: t.isNotNull())) > 0
    restate_prompt = F.when(needs, fill_template(RESTATE_TEMPLATE, {
        "earlier": F.array_join(F.col("earlier"), "\n"), "question": F.col("text")}))
    restated = complete(with_memory.withColumn("_restate", restate_prompt), "_restate", model,
                        out_col="_standalone", error_col="_restate_error")
    restated = cut_lineage(restated.withColumn(
        "standalone", F.when(needs, F.col("_standalone")).otherwise(F.col("text"))))
    asked = restated.select(F.col("standalone").alias("text")).where(F.col("text").isNotNull()).distinct()
    cached = latest_vectors(read_table(spark, base, "embedding_cache"), encoder.name, texts=asked)
    new = embed_column(asked.join(cached, "text", "left_anti"), "text", encoder)
    vectors = cut_lineage(cached.unionByName(new))
    qv = with_vectors(restated, "standalone", vectors, how="left").withColumn("k_eff", R.effective_k())
    chunks = R.with_vectors_of(index_chunks(spark, base), encoder)
    found = _as_hits(top_k_neighbors(qv, chunks, "k_eff", query_id="question_id", cand_id="chunk_id"))
    hits = cut_lineage(found)
    contexts = R.stuff_context(hits.join(chunks.select("chunk_id", "text"), "chunk_id"))
    prompts = qv.join(contexts, "question_id", "left").select(
        "question_id", "session_id", "standalone", "_restate_error",
        fill_template(template, {"context": F.coalesce(F.col("context"), F.lit("")),
                                 "question": F.col("standalone")}).alias("prompt"))
    prompts = prompts.withColumn("prompt", F.when(F.col("_restate_error").isNull(),
                                                  F.col("prompt")))
    answered = complete(prompts, "prompt", model, out_col="answer")
    cited = R.cite_sources(answered, hits.join(chunks.select("chunk_id", "source"), "chunk_id").select("question_id", "rank", "source"))
    return cited.select("question_id", "session_id", "standalone", "answer", "cited", "urls",
                        F.coalesce(F.col("_restate_error"), F.col("error")).alias("error"))


def chunk_documents(spark: SparkSession, base: str, size: int = 1000,
                    overlap: int = 100) -> DataFrame:
    """Overlapping chunks of every documentation file."""
    docs = read_table(spark, base, "doc_files").select("doc_id", "text")
    return R.chunk_documents(docs, size=size, overlap=overlap)


def search_join(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k best documentation files of every question by BM25."""
    docs = read_table(spark, base, "doc_files").select("doc_id", "text")
    questions = read_table(spark, base, "rag_questions").select("question_id", "text")
    return bm25_top_k(questions, docs, k=k, query_id="question_id", doc_id="doc_id")


def keyword_index(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Build or update the saved keyword index of the documentation; return its entries."""
    folder = folder or new_work_path(spark, "keywords")
    update_index(spark, read_table(spark, base, "doc_files").select("doc_id", "text", "modified_at"), folder)
    return index_entries(spark, folder)


def ask_like_a_reader(prompt: str) -> str:
    """Stand-in for a model that writes questions: every other word of the passage's beginning."""
    words = prompt.removeprefix(QUESTION_TEMPLATE.split("{passage}")[0]).split()
    return "What about " + " ".join(words[:60:2]) + "?"


def evaluate_retrieval(spark: SparkSession, base: str, model: ModelFactory | None = None, encoder: EncoderFactory | None = None,
                       k: int = 10) -> DataFrame:
    """How well exact and approximate search find the passage that a question was written for.

    A model writes one question for every distinct indexed text; texts and
    questions are encoded alike. Per method: the questions asked, those whose
    passage is first, among the first 3 and among the first k (as shares), and
    the mean of 1 / its rank, 0 when it isn't found. `n_failed` passages got no
    question and are left out of the shares.
    """
    model, encoder = model or ModelFactory(options=(("rule", ask_like_a_reader),)), encoder or EncoderFactory()
    passages = read_table(spark, base, "chunk_index").where(~is_blank("text")).groupBy("text").agg(F.min("chunk_id").alias("chunk_id"))
    asked = complete(passages.withColumn("prompt", fill_template(QUESTION_TEMPLATE, {"passage": F.col("text")})), "prompt", model,
                     out_col="question").select("chunk_id", "text", "question", "error")
    known = cut_lineage(embed_column(asked, "text", encoder))
    questions = cut_lineage(embed_column(known.where("question <> ''").select("chunk_id", "question"), "question", encoder))
    n_failed = known.where("question is null or question = ''").count()
    out = None
    for method, search in (("exact", top_k_neighbors), ("approximate", approx_top_k_neighbors)):
        hits = search(questions, known, k, query_id="chunk_id", cand_id="chunk_id").where("qid = cid")
        ranked = questions.select("chunk_id").join(hits.select(F.col("qid").alias("chunk_id"), "rank"), "chunk_id", "left")
        shares = [F.avg(F.coalesce((F.col("rank") <= n).cast("double"), F.lit(0.0))).alias(f"recall_{name}")
                  for n, name in ((1, "first"), (3, "three"), (k, "all"))]
        found = ranked.agg(F.count("*").alias("n_questions"), *shares, F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
        found = found.select(F.lit(method).alias("method"), F.lit(k).alias("k"), F.lit(n_failed).alias("n_failed"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def embed_text(spark: SparkSession, base: str, encoder: EncoderFactory | None = None,
               cached_model: str = QUESTION_ENCODER, added: str | None = None) -> DataFrame:
    """Vectors of every needed text that the cache lacks, one call per text.

    Needed texts are route utterances, inbound bodies and question texts that
    are not blank.  The result rows are ready to append to the cache with
    ``parley.operators.vectors.append_to_cache``.  ``added`` names a table that
    such rows went to before; the encoder's texts there aren't encoded again.
    """
    encoder = encoder or EncoderFactory()
    utter = read_table(spark, base, "routes").select(F.explode("utterances").alias("text"))
    bodies = read_table(spark, base, "inbound_messages").select(F.col("body").alias("text"))
    asked = read_table(spark, base, "rag_questions").select("text")
    needed = utter.unionByName(bodies).unionByName(asked).where(~is_blank("text")).distinct()
    cached = read_table(spark, base, "embedding_cache").where(
        (F.col("model") == cached_model) & F.col("embedding").isNotNull()).select("text")
    todo = needed.join(cached, "text", "left_anti")
    if added and path_exists(spark, added):
        todo = todo.join(spark.read.parquet(added).where(F.col("model") == encoder.name), "text", "left_anti")
    return embed_column(todo, "text", encoder).select(
        "text", F.lit(encoder.name).alias("model"), "embedding")


# Reference SQL (DuckDB, tables registered as views under their names): the
# plain brute-force statements of what the jobs above return, used by tests.
_QUESTION_VECTORS_SQL = """
vec AS (
  SELECT text, embedding FROM (
    SELECT text, embedding, row_number() OVER (
      PARTITION BY text ORDER BY created_at DESC, vec_id) AS rn
    FROM embedding_cache WHERE model = 'enc-v2' AND embedding IS NOT NULL) WHERE rn = 1),
q AS (
  SELECT r.question_id, CASE WHEN r.k BETWEEN 1 AND 20 THEN r.k ELSE 3 END AS k,
         v.embedding AS qv
  FROM rag_questions r JOIN vec v ON r.text = v.text),
c AS (SELECT chunk_id, embedding AS cv FROM chunk_index WHERE embedding IS NOT NULL),
d AS (
  SELECT q.question_id, q.k, c.chunk_id,
         list_sum(list_transform(range(1, len(q.qv) + 1),
                  lambda i: (q.qv[i]::DOUBLE - c.cv[i]::DOUBLE) * (q.qv[i]::DOUBLE - c.cv[i]::DOUBLE)))
           AS distance
  FROM q, c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id) AS rank
  FROM d),
hits AS (SELECT question_id, rank::INTEGER AS rank, chunk_id, distance FROM ranked
         WHERE rank <= k)
"""

NEAREST_CHUNKS_SQL = "WITH " + _QUESTION_VECTORS_SQL + "SELECT * FROM hits"

NEAREST_CHUNKS_FIRST_QUESTION_SQL = "WITH " + _QUESTION_VECTORS_SQL.replace(
    "FROM rag_questions r JOIN vec v ON r.text = v.text)",
    "FROM rag_questions r JOIN vec v ON r.text = v.text ORDER BY r.question_id LIMIT 1)").replace(
    "CASE WHEN r.k BETWEEN 1 AND 20 THEN r.k ELSE 3 END AS k", "3 AS k") + \
    "SELECT rank, chunk_id, distance FROM hits"

QUESTION_CONTEXTS_SQL = "WITH " + _QUESTION_VECTORS_SQL + """
SELECT h.question_id, string_agg(c.text, chr(10) || chr(10) ORDER BY h.rank) AS context
FROM hits h JOIN chunk_index c ON h.chunk_id = c.chunk_id GROUP BY h.question_id
"""

ANSWER_PROMPTS_SQL = "WITH " + _QUESTION_VECTORS_SQL + """,
ctx AS (
  SELECT h.question_id, string_agg(c.text, chr(10) || chr(10) ORDER BY h.rank) AS context
  FROM hits h JOIN chunk_index c ON h.chunk_id = c.chunk_id GROUP BY h.question_id)
SELECT ctx.question_id,
       'Answer from these passages.' || chr(10) || chr(10) || ctx.context || chr(10) || chr(10)
       || 'Question: ' || r.text AS prompt
FROM ctx JOIN rag_questions r ON ctx.question_id = r.question_id
"""

CHUNK_LINKS_SQL = """
SELECT chunk_id, 'https://docs.example.org/' || replace(substr(source, 10), '.md', '') AS url
FROM chunk_index
"""

SESSION_EARLIER_QUESTIONS_SQL = """
SELECT question_id, session_id,
       coalesce(list(text) OVER (PARTITION BY session_id ORDER BY asked_at, question_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                []::VARCHAR[]) AS earlier
FROM rag_questions
"""

BM25_TOP3_SQL = r"""
WITH doc_tokens AS (
  SELECT doc_id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda t: lower(t)) AS toks
  FROM doc_files),
stats AS (SELECT count(*)::DOUBLE AS n, avg(len(toks))::DOUBLE AS avgdl FROM doc_tokens),
postings AS (
  SELECT doc_id, term, count(*) AS tf FROM (
    SELECT doc_id, unnest(toks) AS term FROM doc_tokens) GROUP BY doc_id, term),
dfs AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
qterms AS (
  SELECT DISTINCT question_id, term FROM (
    SELECT question_id,
           unnest(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda t: lower(t))) AS term
    FROM rag_questions WHERE text IS NOT NULL)),
scored AS (
  SELECT q.question_id, p.doc_id,
         sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (1 - 0.75 + 0.75 * len(dt.toks) / s.avgdl))) AS score
  FROM qterms q JOIN postings p ON q.term = p.term JOIN dfs d ON d.term = q.term
  JOIN doc_tokens dt ON dt.doc_id = p.doc_id, stats s
  GROUP BY q.question_id, p.doc_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank
  FROM scored WHERE score > 0)
SELECT question_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 3
"""


def retrieval_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How often each indexed document is retrieved by ``knn_join``.

    One row per document of the chunk index: its chunk count, the number of
    (question, chunk) hits on its chunks and the number of distinct questions
    that retrieved it (0 for documents no question reaches).
    """
    index = read_table(spark, base, "chunk_index").select("chunk_id", "doc_id")
    hits = knn_join(spark, base).join(index, "chunk_id")
    per_doc = hits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("hits"),
                                         F.count_distinct("question_id").alias("questions"))
    chunks = index.groupBy("doc_id").agg(F.count(F.lit(1)).alias("chunks"))
    return chunks.join(per_doc, "doc_id", "left").select(
        "doc_id", "chunks", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("questions", F.lit(0)).alias("questions"))


RETRIEVAL_COVERAGE_SQL = "WITH " + _QUESTION_VECTORS_SQL + """,
per_doc AS (
  SELECT ci.doc_id, count(*) AS hits, count(DISTINCT h.question_id) AS questions
  FROM hits h JOIN chunk_index ci ON h.chunk_id = ci.chunk_id GROUP BY ci.doc_id),
chunks AS (SELECT doc_id, count(*) AS chunks FROM chunk_index GROUP BY doc_id)
SELECT c.doc_id, c.chunks, coalesce(p.hits, 0) AS hits, coalesce(p.questions, 0) AS questions
FROM chunks c LEFT JOIN per_doc p ON c.doc_id = p.doc_id
"""


def duplicate_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Chunk texts that occur in more than one document of the index.

    Equal texts tie in every nearest-chunk search, so these are the places
    where documentation repeats itself.  One row per such text and document,
    with the number of documents holding the text; counts are aggregates, so
    a boilerplate chunk found in a large share of the documents is never
    gathered into one row.
    """
    index = read_table(spark, base, "chunk_index").select("doc_id", "text")
    pairs = index.groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    shared = pairs.groupBy("text").agg(F.count(F.lit(1)).alias("n_docs")) \
        .where(F.col("n_docs") > 1)
    return pairs.join(shared, "text").select("text", "doc_id", "n_chunks", "n_docs")


DUPLICATE_CHUNKS_SQL = """
WITH pairs AS (SELECT text, doc_id, count(*) AS n_chunks FROM chunk_index GROUP BY 1, 2),
shared AS (SELECT text, count(*) AS n_docs FROM pairs GROUP BY text HAVING count(*) > 1)
SELECT p.text, p.doc_id, p.n_chunks, s.n_docs FROM pairs p JOIN shared s ON p.text = s.text
"""
