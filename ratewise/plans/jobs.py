"""Jobs over one delivery folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the named entry points of the library.  They read the tables of the
folder (``products``, ``reviews``, ``image_files``, ``image_features`` and the
three word lists) and run one operator or composite plan over all of them.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import text as tx
from ratewise.operators import catalog, encoding, filters, history, image_encoder, image_features as imf, images, intervals, metrics
from ratewise.operators import ranking, reports, screening, sentences, similar
from ratewise.operators import tfidf, topk
from ratewise.operators import text as textops
from ratewise.operators.wordlists import WordLists
from ratewise.plans import prepare, training_table
from ratewise.session import checkpoint_root, files_key, work_dir
from ratewise.sources import image_store, ingest
from ratewise.sources.tables import Tables
from ratewise.streaming import jobs as streams, links

log = logging.getLogger(__name__)

SEED = 7
FIT_CUTOFF = 1483228800  # 2017-01-01 00:00:00 UTC
TOP_TERMS = 64


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _words(t: Tables) -> WordLists:
    return WordLists.from_folder(t)


# ---- ingestion and listing -------------------------------------------------

def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_reviews(spark, f"{folder}/reviews.parquet", work_dir(spark, "reviews"))


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_products(spark, f"{folder}/products.parquet", work_dir(spark, "products"))


def scan_image_files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.scan_image_files(_t(spark, folder).image_files)


# ---- filters ---------------------------------------------------------------

def drop_empty_products(spark: SparkSession, folder: str) -> DataFrame:
    p = _t(spark, folder).products
    return filters.drop_all_null(p, ["title", "brand", "description"]).select("product_row_id", "asin")


def drop_empty_reviews(spark: SparkSession, folder: str) -> DataFrame:
    r = _t(spark, folder).reviews
    return filters.drop_all_null(r, ["reviewText", "summary"]).select("review_id", "asin", "reviewerID")


def filter_min_item_reviews(spark: SparkSession, folder: str, k: int = filters.ITEM_MINIMUM) -> DataFrame:
    return filters.min_rows(_t(spark, folder).reviews.select("review_id", "asin"), "asin", k)


def filter_min_support(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_min_support(_t(spark, folder).reviews.select("review_id", "asin", "reviewerID"))


def iterated_support_filter(spark: SparkSession, folder: str) -> DataFrame:
    rows, rounds = filters.iterated_support_filter(_t(spark, folder).reviews.select("review_id", "asin", "reviewerID"))
    log.warning("iterated support filter converged after %d rounds", rounds)
    return rows


# ---- catalogue and image store ---------------------------------------------

def dedupe_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dedupe_products(_t(spark, folder).products)


def duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_products(_t(spark, folder).products)


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_reviews(_t(spark, folder).reviews)


def first_file_per_asin(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.first_file_per_stem(_t(spark, folder).image_files).select("stem", "path", "n_files", "length")


def image_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.image_manifest(_t(spark, folder).products)


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.pending_downloads(catalog.image_manifest(t.products), t.image_files)


def intersect_image_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.intersect_image_keys(t.products, t.image_files)


def image_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalog.image_coverage(t.products, t.image_files)


def sync_images(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the first image of every catalogue product not yet stored; one status row per target.

    New files go to a store folder kept per delivery under the checkpoint
    folder, so a rerun finds them and reports them as present.
    """
    t = _t(spark, folder)
    store = f"{checkpoint_root(spark).rstrip('/')}/image_store/{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    stored = t.image_files.select("path").unionByName(image_store.list_store(spark, store).select("path"))
    targets = catalog.download_targets(catalog.image_manifest(t.products))
    statuses = image_store.sync(targets, stored, store, work_dir(spark, "sync_status"))
    log.warning("image sync: %s", image_store.status_counts(statuses))
    return statuses


def attach_image_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return imf.attach_image_features(t.products, t.image_features)


def decode_resize_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.decode_resize(_t(spark, folder).image_files)


def _photo_encoder(spark: SparkSession, folder: str, decoded: DataFrame) -> image_encoder.Encoder | None:
    """The encoder learned from the photos of a delivery, which all jobs on the same files share."""
    key = files_key(spark, f"{folder.rstrip('/')}/image_files.parquet")
    return image_encoder.kept_encoder(decoded, f"{checkpoint_root(spark).rstrip('/')}/image-encoders/{key}")


def embed_images(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every decodable stored image, by a network that is frozen once it has been learned."""
    decoded = images.decode_resize(_t(spark, folder).image_files)
    encoder = _photo_encoder(spark, folder, decoded)
    if encoder is None:
        return spark.createDataFrame([], "path string, features array<float>")
    return images.embed(decoded, encoder.network, image_encoder.WIDTH)


def learn_image_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every stored photo from an encoder learned from all of them and kept for later ones."""
    decoded = images.decode_resize(_t(spark, folder).image_files)
    encoder = _photo_encoder(spark, folder, decoded)
    return encoder.encode(decoded) if encoder else spark.createDataFrame([], "path string, features array<double>")


def image_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return imf.feature_stats(imf.features_by_path(_t(spark, folder).image_features))


def standardize_image_features(spark: SparkSession, folder: str) -> DataFrame:
    vectors = imf.features_by_path(_t(spark, folder).image_features)
    return imf.standardize(vectors, imf.feature_stats(vectors)).select("path", "image")


# ---- reports ---------------------------------------------------------------

def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_distribution(_t(spark, folder).reviews)


def item_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.item_review_stats(_t(spark, folder).reviews)


def user_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_review_stats(_t(spark, folder).reviews)


def verified_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.verified_rating_gap(_t(spark, folder).reviews)


def vote_weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vote_weighted_ratings(_t(spark, folder).reviews)


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Length in normalised words of reviews with a text or summary, per rating."""
    t = _t(spark, folder)
    texted = filters.drop_all_null(t.reviews, ["reviewText", "summary"])
    pool = tx.pool(*[F.col(c) for c in textops.REVIEW_TEXT])
    words = F.size(F.filter(F.split(pool, " "), lambda w: F.length(w) > 0))
    lengths = textops.normalize_columns(texted, textops.REVIEW_TEXT, _words(t)).select("overall", words.alias("words"))
    return reports.length_stats(lengths, "overall", "words")


def screen_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable reviews and quarantined ones apart, and log how many rows each reason holds back."""
    t = _t(spark, folder)
    out = work_dir(spark, "screened-reviews")
    screened = screening.screen(t.reviews, t.products, out)
    log.warning("reviews screened into %s: %s", out, {r["reason"]: r["count"] for r in screening.reason_counts(screened).collect()})
    return screened.select("review_id", "reasons")


def approx_dataset_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_dimensions(_t(spark, folder).reviews)


def approx_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.popular_items(_t(spark, folder).reviews)


def join_reviews_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    r = t.reviews.select("review_id", "asin", "reviewerID", "overall")
    p = t.products.select("product_row_id", "asin", "title")
    return r.join(p, "asin").select("review_id", "product_row_id", "asin", "reviewerID", "overall", "title")


# ---- metrics with the item-mean baseline -------------------------------------

def _baseline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.item_mean_predictions(_t(spark, folder).reviews)


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_errors(_baseline(spark, folder))


def pearson_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pearson_correlation(_baseline(spark, folder))


def pearson_significance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pearson_significance(_baseline(spark, folder))


def error_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95% intervals for the errors of predicting each rating from 1 to 5 by its product's mean rating."""
    scored = metrics.item_mean_predictions(_t(spark, folder).reviews.where(F.col("overall").between(1, 5)))
    return intervals.error_intervals(topk.stored(scored, "scored-reviews"), "review_id")


# ---- ordering, samples and splits --------------------------------------------

def sort_by_review_time(spark: SparkSession, folder: str) -> DataFrame:
    r = _t(spark, folder).reviews.select("review_id", "unixReviewTime")
    return ranking.sort_by_time(r)


def sample_products(spark: SparkSession, folder: str, fraction: float = 0.5, seed: int = SEED) -> DataFrame:
    p = _t(spark, folder).products.select("product_row_id", "asin")
    return ranking.sample_exact(p, fraction, seed, "product_row_id")


def rebalance_ratings(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    t = _t(spark, folder)
    prepared = prepare.prepare_reviews(t.reviews, _words(t))
    return ranking.rebalance_ratings(prepared.select("review_id", "overall"), seed)


# ---- text ------------------------------------------------------------------

def flatten_text(spark: SparkSession, folder: str) -> DataFrame:
    p = _t(spark, folder).products
    return p.select("product_row_id", tx.flatten_text(F.col("description")).alias("description_text"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    return textops.tokens(_t(spark, folder).reviews)


def filter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.word_tokens(t.reviews, _words(t))


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.lemmatize_tokens(t.reviews, _words(t))


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.stem_tokens(t.reviews, _words(t))


def normalize_review_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.normalize_review_text(t.reviews, _words(t))


def normalize_product_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.normalize_product_text(t.products, _words(t))


def pool_review_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.pool_review_text(t.reviews, _words(t))


def pool_product_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return textops.pool_product_text(t.products, _words(t))


def review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    normed = textops.normalize_review_text(t.reviews, _words(t))
    return textops.vocabulary(normed, list(textops.REVIEW_TEXT), "n_reviews")


def product_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    normed = textops.normalize_product_text(t.products, _words(t))
    return textops.vocabulary(normed, list(textops.PRODUCT_TEXT), "n_products")


def split_sentences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sentences of all review texts; the abbreviations found are kept under ``out`` for new texts."""
    reviews = _t(spark, folder).reviews
    out = out or work_dir(spark, "sentences")
    sentences.token_counts(reviews, "reviewText").write.parquet(f"{out}/token_counts")
    sentences.abbreviations(spark.read.parquet(f"{out}/token_counts")).write.parquet(f"{out}/abbreviations")
    log.warning("abbreviations stored in %s/abbreviations", out)
    return sentences.split_sentences(reviews, spark.read.parquet(f"{out}/abbreviations"), "review_id", "reviewText")


def features_before_review(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier reviews say about the product and the reviewer of each review."""
    t = _t(spark, folder)
    return history.features_before_review(t.reviews, _words(t))


# ---- TF-IDF over review texts -------------------------------------------------

def _review_docs(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).reviews.select("review_id", "reviewText", "unixReviewTime")


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf.fit(_review_docs(spark, folder), "reviewText").vocabulary


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    docs = _review_docs(spark, folder)
    counts = tfidf.term_counts(docs, "review_id", "reviewText")
    model = tfidf.fit(docs, "reviewText", indexed=False)
    return tfidf.weigh(counts, model.vocabulary, "review_id").select("review_id", "term", "tf", "weight")


def tfidf_top_terms(spark: SparkSession, folder: str, k: int = TOP_TERMS) -> DataFrame:
    docs = _review_docs(spark, folder)
    counts = tfidf.term_counts(docs, "review_id", "reviewText")
    model = tfidf.fit(docs, "reviewText", indexed=False)
    kept = model.vocabulary.join(F.broadcast(tfidf.top_terms(counts, k)), "term")
    return tfidf.weigh(counts, kept, "review_id").select("review_id", "term", "weight")


def tfidf_fit_on_train(spark: SparkSession, folder: str, cutoff: int = FIT_CUTOFF) -> DataFrame:
    docs = _review_docs(spark, folder)
    older = docs.where(F.col("unixReviewTime") < cutoff)
    newer = docs.where(F.col("unixReviewTime") >= cutoff)
    model = tfidf.fit(older, "reviewText", indexed=False)
    counts = tfidf.term_counts(newer, "review_id", "reviewText")
    return tfidf.weigh(counts, model.vocabulary, "review_id").select("review_id", "term", "tf", "weight")


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.encode_ids(_t(spark, folder).reviews)


# ---- preparation and the training table ----------------------------------------

def prepare_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared products; the mean and deviation per image position are kept under ``out`` for new vectors."""
    t = _t(spark, folder)
    prepared = prepare.prepare_products(t.products, t.image_features, _words(t))
    out = out or work_dir(spark, "prepared-products")
    prepared.stats.write.parquet(f"{out}/image_stats")
    log.warning("image statistics stored in %s/image_stats", out)
    return prepared.table


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most like each one in text and photo."""
    return similar.similar_products(prepare_products(spark, folder))


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prepare.prepare_reviews(t.reviews, _words(t))


def stored_training_table(spark: SparkSession, folder: str) -> training_table.TrainingTable:
    """Prepare both sides, join, vectorise and encode; written to a fresh work folder."""
    t = _t(spark, folder)
    words = _words(t)
    products = prepare.prepare_products(t.products, t.image_features, words).table
    reviews = prepare.prepare_reviews(t.reviews, words)
    return training_table.build(reviews, products, work_dir(spark, "training"))


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored_training_table(spark, folder).table


def dataset_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    tt = stored_training_table(spark, folder)
    return reports.table_dimensions(tt.table, tt.vocabulary)


def support_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    words = _words(t)
    reviews = t.reviews.select("review_id", "asin", "reviewerID", "reviewText", "summary")
    items = filters.min_rows(reviews, "asin", filters.ITEM_MINIMUM)
    users = filters.min_rows(items, "reviewerID", filters.USER_MINIMUM)
    texted = filters.drop_all_null(users, ["reviewText", "summary"])
    # Standardising drops no rows, so the pooled products give the joined rows.
    products = prepare.pooled_products(t.products, t.image_features, words).select("asin")
    joined = texted.join(products, "asin")
    stages = [("input", reviews), ("items", items), ("users", users), ("text", texted), ("joined", joined)]
    out = None
    for name, df in stages:
        row = reports.stage_counts(name, df)
        out = row if out is None else out.unionByName(row)
    return out


def train_test_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    rows = stored_training_table(spark, folder).table.select("review_id")
    return ranking.split_column(rows, seed, "review_id", 0.2).select("review_id", "split")


def validation_holdout(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    rows = stored_training_table(spark, folder).table.select("review_id")
    return ranking.split_column(rows, seed, "review_id", 0.2, 0.2).select("review_id", "split")


# ---- streams over the delivery's tables --------------------------------------

def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Table and checkpoint of a stream over one delivery, the same in every session, so that a restart resumes."""
    base = f"{checkpoint_root(spark).rstrip('/')}/streams/{hashlib.sha1(folder.encode()).hexdigest()[:16]}/{name}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_item_support(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, folder, "item_support")
    return streams.item_support(spark, f"{folder}/reviews.parquet", table, checkpoint)


def stream_image_manifest(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, folder, "image_manifest")
    return streams.download_targets(spark, f"{folder}/products.parquet", table, checkpoint)


def stream_normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, folder, "normalize_reviews")
    return streams.normalized_reviews(spark, f"{folder}/reviews.parquet", _words(_t(spark, folder)), table, checkpoint)


def stream_link_reviews(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, folder, "link_reviews")
    return links.link_reviews(spark, f"{folder}/reviews.parquet", f"{folder}/products.parquet", table, checkpoint)
