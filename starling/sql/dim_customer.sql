WITH filled AS (
  SELECT _ingested_at AS load, id AS customer_id, coalesce(name, 'Unknown') AS name, coalesce(sex, 'Other') AS sex,
         coalesce(mail, 'unknown@gmail.com') AS mail, coalesce(birthdate, DATE '1900-01-01') AS birthdate,
         created_at AS signup_date
  FROM shoppers),
batch AS (
  SELECT load, customer_id, trim(name, ' ') AS name,
         CASE lower(trim(sex, ' ')) WHEN '1' THEN '1' WHEN 'm' THEN '1' WHEN 'male' THEN '1'
                                    WHEN '2' THEN '2' WHEN 'f' THEN '2' WHEN 'female' THEN '2' ELSE '3' END AS sex,
         trim(mail, ' ') AS mail, birthdate, signup_date
  FROM (SELECT DISTINCT * FROM filled WHERE customer_id IS NOT NULL)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load ORDER BY customer_id) AS r,
         min(load) OVER (PARTITION BY customer_id) AS first_load,
         max(load) OVER (PARTITION BY customer_id) AS last_load
  FROM batch),
spent AS (
  SELECT l.load, coalesce(max(n.r), 0) AS m
  FROM (SELECT DISTINCT load FROM batch) l LEFT JOIN numbered n ON n.load = l.load AND n.load = n.first_load
  GROUP BY l.load),
offsets AS (
  SELECT load, coalesce(sum(m) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM spent),
keys AS (
  SELECT n.customer_id, o.off + n.r AS customer_key
  FROM numbered n JOIN offsets o ON o.load = n.load WHERE n.load = n.first_load)
SELECT k.customer_key, n.customer_id, n.name, n.sex, n.mail, n.birthdate, n.signup_date
FROM numbered n JOIN keys k ON k.customer_id = n.customer_id
WHERE n.load = n.last_load
