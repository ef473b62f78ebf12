WITH filled AS (
  SELECT id AS customer_id, coalesce(name, 'Unknown') AS name, coalesce(sex, 'Other') AS sex,
         coalesce(mail, 'unknown@gmail.com') AS mail, coalesce(birthdate, DATE '1900-01-01') AS birthdate,
         created_at AS signup_date
  FROM shoppers),
kept AS (SELECT DISTINCT * FROM filled WHERE customer_id IS NOT NULL)
SELECT customer_id, trim(name, ' ') AS name,
       CASE lower(trim(sex, ' ')) WHEN '1' THEN '1' WHEN 'm' THEN '1' WHEN 'male' THEN '1'
                                  WHEN '2' THEN '2' WHEN 'f' THEN '2' WHEN 'female' THEN '2' ELSE '3' END AS sex,
       trim(mail, ' ') AS mail, birthdate, signup_date
FROM kept
