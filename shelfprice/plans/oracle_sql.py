"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views under
their own names (``catalog_train``, ``catalog_test``, ``image_store``, ...).  The
test-suite runs them in DuckDB and compares with the Spark jobs.  The shared
prefixes below define the listing views the jobs build.
"""

# Train listings: identical rows collapsed, ids still holding several rows left out.
TRAIN_LISTINGS_CTE = """
d_train AS (SELECT DISTINCT sample_id, catalog_content, image_link, price, brand FROM catalog_train),
train_listings AS (
  SELECT * FROM d_train
  WHERE sample_id IN (SELECT sample_id FROM d_train GROUP BY sample_id HAVING count(*) = 1))
"""

# Listings of both tables with a split column; split takes part in row identity.
ALL_LISTINGS_CTE = """
d_all AS (
  SELECT DISTINCT sample_id, catalog_content, image_link, price, brand, 'train' AS split FROM catalog_train
  UNION ALL
  SELECT DISTINCT sample_id, catalog_content, image_link, CAST(NULL AS DOUBLE), brand, 'test' FROM catalog_test),
listings AS (
  SELECT * FROM d_all
  WHERE sample_id IN (SELECT sample_id FROM d_all GROUP BY sample_id HAVING count(*) = 1))
"""

# Right-closed price quintile bins and the md5-ranked stratified folds of train listings.
TRAIN_FOLDS_CTE = TRAIN_LISTINGS_CTE + """,
priced AS (SELECT *, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS y
           FROM train_listings),
edges AS (SELECT list_distinct(list_transform(
            quantile_cont(y, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda e: round(e, 9))) AS e FROM priced),
binned AS (SELECT priced.*,
             CAST(greatest(len(list_filter(e, lambda v: v < y)), 1) - 1 AS INTEGER) AS bin
           FROM priced, edges),
folded AS (SELECT *, CAST((row_number() OVER (
             ORDER BY bin, md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) - 1) % 5 AS INTEGER) AS fold
           FROM binned)
"""

BRAND_ONLY_BASELINE = "WITH " + TRAIN_FOLDS_CTE + """,
b AS (SELECT *, coalesce(brand, 'unknown') AS cb,
             CASE WHEN price IS NULL OR isnan(price) THEN NULL ELSE price END AS vp FROM folded),
bf AS (SELECT cb, fold, sum(vp) AS s, count(vp) AS c FROM b GROUP BY cb, fold),
bt AS (SELECT cb, sum(s) AS ts, sum(c) AS tc FROM bf GROUP BY cb),
overall AS (SELECT avg(vp) AS m FROM b),
pred AS (
  SELECT b.fold, b.y,
         coalesce(CASE WHEN bt.tc - coalesce(bf.c, 0) > 0
                       THEN (bt.ts - coalesce(bf.s, 0)) / (bt.tc - coalesce(bf.c, 0)) END,
                  overall.m) AS p
  FROM b JOIN bt USING (cb) LEFT JOIN bf USING (cb, fold), overall)
SELECT fold, CAST(count(*) AS BIGINT) AS rows,
       100 * avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0 ELSE abs(p - y) / ((abs(y) + abs(p)) / 2) END) AS smape
FROM pred GROUP BY fold
"""

NULL_PROFILE = """
WITH tr AS (SELECT CAST(count(*) AS BIGINT) AS n,
                   count(*) FILTER (WHERE sample_id IS NULL) AS sample_id,
                   count(*) FILTER (WHERE catalog_content IS NULL) AS catalog_content,
                   count(*) FILTER (WHERE image_link IS NULL) AS image_link,
                   count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
                   count(*) FILTER (WHERE brand IS NULL) AS brand FROM catalog_train),
     te AS (SELECT CAST(count(*) AS BIGINT) AS n,
                   count(*) FILTER (WHERE sample_id IS NULL) AS sample_id,
                   count(*) FILTER (WHERE catalog_content IS NULL) AS catalog_content,
                   count(*) FILTER (WHERE image_link IS NULL) AS image_link,
                   count(*) FILTER (WHERE brand IS NULL) AS brand FROM catalog_test)
SELECT 'catalog_train' AS "table", "column", CAST(missing AS BIGINT) AS missing, n AS rows
FROM (UNPIVOT tr ON sample_id, catalog_content, image_link, price, brand INTO NAME "column" VALUE missing)
UNION ALL
SELECT 'catalog_test', "column", CAST(missing AS BIGINT), n
FROM (UNPIVOT te ON sample_id, catalog_content, image_link, brand INTO NAME "column" VALUE missing)
"""

PRICE_SUMMARY = """
SELECT CAST(count(p) AS BIGINT) AS count, min(p) AS min, median(p) AS median, max(p) AS max,
       avg(p) AS mean, stddev_samp(p) AS std, skewness(p) AS skew
FROM (SELECT price AS p FROM catalog_train WHERE price IS NOT NULL AND NOT isnan(price))
"""

TEXT_LENGTH_PROFILE = """
SELECT 'catalog_train' AS "table", CAST(min(length(catalog_content)) AS INTEGER) AS len_min,
       CAST(floor(median(length(catalog_content))) AS INTEGER) AS len_median FROM catalog_train
UNION ALL
SELECT 'catalog_test', CAST(min(length(catalog_content)) AS INTEGER),
       CAST(floor(median(length(catalog_content))) AS INTEGER) FROM catalog_test
"""

DUPLICATE_ROWS = """
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS duplicate_rows, CAST(count(*) AS BIGINT) AS groups
FROM (SELECT count(*) AS c FROM catalog_train
      GROUP BY sample_id, catalog_content, image_link, price, brand HAVING count(*) > 1)
"""

DUPLICATE_KEYS = """
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_sample_id,
       CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_ids
FROM (SELECT count(*) AS c FROM catalog_train GROUP BY sample_id)
"""

URL_BASENAME = """
SELECT image_link, regexp_extract(regexp_replace(image_link, '/+$', ''), '[^/]*$') AS image_file
FROM (SELECT image_link FROM catalog_train UNION SELECT image_link FROM catalog_test)
WHERE image_link IS NOT NULL
"""

# Base names of stored files under the link-named train folder, at any depth.
_STORED_NAMES = """
stored AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM image_store
           WHERE starts_with(path, 'file:/mnt/catalog/images/train/')),
rows_ AS (SELECT sample_id, image_link,
                 regexp_extract(regexp_replace(image_link, '/+$', ''), '[^/]*$') AS image_file
          FROM catalog_train)
"""

ASSET_COVERAGE = "WITH " + _STORED_NAMES + """
SELECT CAST(count(DISTINCT image_file) AS BIGINT) AS unique_filenames,
       CAST(count(*) FILTER (WHERE image_file IN (SELECT name FROM stored)) AS BIGINT) AS rows_with_file,
       CAST(count(*) FILTER (WHERE image_file IS NULL OR image_file NOT IN (SELECT name FROM stored))
            AS BIGINT) AS rows_without_file
FROM rows_
"""

MISSING_ASSETS = "WITH " + _STORED_NAMES + """
SELECT sample_id, image_link, image_file FROM rows_
WHERE image_file IS NULL OR image_file NOT IN (SELECT name FROM stored)
"""

SHARED_ASSETS = "WITH " + _STORED_NAMES + """
SELECT image_file, CAST(count(*) AS BIGINT) AS count FROM rows_
WHERE image_file IS NOT NULL GROUP BY image_file HAVING count(*) > 1
"""

LIST_ASSETS = """
SELECT regexp_extract(path, '[^/]*$') AS name, CAST(count(*) AS BIGINT) AS files FROM image_store
WHERE starts_with(path, 'file:/mnt/catalog/images/train/') GROUP BY 1
"""

DISTINCT_LINKS = """
SELECT image_link, CAST(count(*) AS BIGINT) AS rows FROM catalog_train
WHERE image_link IS NOT NULL GROUP BY image_link
"""

CATALOG_KEY_VALIDATION = """
WITH u AS (SELECT sample_id, catalog_content, image_link, price, brand, 'train' AS split FROM catalog_train
           UNION ALL
           SELECT sample_id, catalog_content, image_link, NULL, brand, 'test' FROM catalog_test),
g AS (SELECT sample_id, count(*) FILTER (WHERE split = 'train') AS tr,
             count(*) FILTER (WHERE split = 'test') AS te FROM u GROUP BY sample_id),
d AS (SELECT sample_id, count(*) AS listings FROM (SELECT DISTINCT * FROM u) GROUP BY sample_id)
SELECT sample_id, CAST(tr AS BIGINT) AS train_rows, CAST(te AS BIGINT) AS test_rows,
       CAST(listings AS BIGINT) AS listings
FROM g JOIN d USING (sample_id) WHERE listings > 1
"""

STACK_SPLITS = "WITH " + ALL_LISTINGS_CTE + """
SELECT sample_id, split, catalog_content, image_link, brand, price FROM listings
"""

LOG_TARGET = "WITH " + TRAIN_LISTINGS_CTE + """,
p AS (SELECT sample_id, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price_filled
      FROM train_listings)
SELECT sample_id, price_filled, ln(1 + price_filled) AS y_log FROM p WHERE price_filled >= 0
"""

# Ids whose image vectors reduce to exactly one distinct non-NULL vector of 192 values.
_USABLE_VECTORS = """
usable AS (SELECT sample_id, any_value(embedding) AS embedding FROM image_vectors
           WHERE embedding IS NOT NULL AND len(embedding) = 192
           GROUP BY sample_id HAVING count(DISTINCT embedding) = 1)
"""

MISSING_EMBEDDINGS = "WITH " + ALL_LISTINGS_CTE + "," + _USABLE_VECTORS + """
SELECT split, sample_id FROM listings WHERE sample_id NOT IN (SELECT sample_id FROM usable)
"""

ATTACH_EMBEDDING = "WITH " + ALL_LISTINGS_CTE + "," + _USABLE_VECTORS + """
SELECT l.sample_id, l.split,
       coalesce(u.embedding, CAST(list_transform(range(192), lambda i: 0.0) AS FLOAT[])) AS image_vec
FROM listings l LEFT JOIN usable u USING (sample_id)
"""

CHECK_FEATURE_COVERAGE = "WITH " + ALL_LISTINGS_CTE + """,
fc AS (SELECT sample_id, count(*) AS c FROM image_vectors GROUP BY sample_id),
r AS (SELECT
  (SELECT count(*) FROM listings) AS listings,
  (SELECT count(*) FROM image_vectors) AS feature_rows,
  (SELECT count(*) FROM listings WHERE sample_id NOT IN (SELECT sample_id FROM fc)) AS missing,
  (SELECT coalesce(sum(c), 0) FROM fc WHERE sample_id NOT IN (SELECT sample_id FROM listings)) AS extra,
  (SELECT count(*) FROM fc WHERE c > 1) AS repeated)
SELECT CAST(listings AS BIGINT) AS listings, CAST(feature_rows AS BIGINT) AS feature_rows,
       CAST(missing AS BIGINT) AS missing, CAST(extra AS BIGINT) AS extra,
       CAST(repeated AS BIGINT) AS repeated, missing = 0 AND extra = 0 AND repeated = 0 AS ok
FROM r
"""

SANITIZE_FEATURES = """
SELECT sample_id, list_transform(embedding, lambda x: CAST(CASE
         WHEN x IS NULL THEN NULL WHEN isnan(x) OR isinf(x) THEN 0
         WHEN x > 1e6 THEN 1e6 WHEN x < -1e6 THEN -1e6 ELSE x END AS FLOAT)) AS embedding
FROM image_vectors
"""

FEATURE_STORE_ROUND_TRIP = "SELECT sample_id, embedding FROM image_vectors"

QUANTILE_BINS = "WITH " + TRAIN_FOLDS_CTE + "SELECT sample_id, y AS price, bin FROM binned"

STRATIFIED_FOLDS = "WITH " + TRAIN_FOLDS_CTE + "SELECT sample_id, bin, fold FROM folded"

EQUAL_WIDTH_BINS = "WITH " + TRAIN_LISTINGS_CTE + """,
priced AS (SELECT *, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS y
           FROM train_listings),
mm AS (SELECT min(y) AS lo, max(y) AS hi FROM priced),
edges AS (SELECT list_distinct(list_transform(range(6), lambda i: round(lo + i * (hi - lo) / 5, 9))) AS e
          FROM mm)
SELECT sample_id, y AS price, CAST(greatest(len(list_filter(e, lambda v: v < y)), 1) - 1 AS INTEGER) AS bin
FROM priced, edges
"""

OOF_TARGET_ENCODE = "WITH " + TRAIN_FOLDS_CTE + """,
b AS (SELECT *, coalesce(brand, 'unknown') AS cb,
             CASE WHEN price IS NULL OR isnan(price) THEN NULL ELSE price END AS vp FROM folded),
bf AS (SELECT cb, fold, sum(vp) AS s, count(vp) AS c FROM b GROUP BY cb, fold),
bt AS (SELECT cb, sum(s) AS ts, sum(c) AS tc FROM bf GROUP BY cb),
overall AS (SELECT avg(vp) AS m FROM b)
SELECT b.sample_id, b.fold,
       ln(1 + coalesce(CASE WHEN bt.tc - coalesce(bf.c, 0) > 0
                            THEN (bt.ts - coalesce(bf.s, 0)) / (bt.tc - coalesce(bf.c, 0)) END,
                       overall.m)) AS brand_enc
FROM b JOIN bt USING (cb) LEFT JOIN bf USING (cb, fold), overall
"""
