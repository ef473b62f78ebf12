-- The batch id is the job's fixed id for the shoppers batch of the 2015-01-05 01:01:01 UTC run.
SELECT id, name, sex, mail, birthdate, login_username, login_password, created_at, updated_at,
       TIMESTAMPTZ '2015-01-05 01:01:01+00' AS _ingested_at, '532fd26f-e6f6-5a2a-ae5f-020c6584a67d' AS _batch_id,
       false AS _is_deleted
FROM shoppers
