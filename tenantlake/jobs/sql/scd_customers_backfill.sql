-- States the roles that the mapping gives: city and segment open versions, and a new name
-- overwrites name and email.
WITH RECURSIVE ${landed_customers},
daily AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant_id, customer_id, site_no ORDER BY ingestion_date
    ) AS step
    FROM (
        SELECT * FROM landed_customers WHERE customer_id IS NOT NULL AND site_no IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY tenant_id, customer_id, site_no, ingestion_date
            ORDER BY customer_name DESC, email DESC, city DESC, segment DESC, credit_limit DESC
        ) = 1
    )
),
active AS (
    SELECT customer_id, site_no, customer_name, email, city, segment, credit_limit, tenant_id,
        ingestion_date, step
    FROM daily WHERE step = 1
    UNION ALL
    SELECT * EXCLUDE (opens) FROM (
        SELECT a.city IS DISTINCT FROM d.city OR a.segment IS DISTINCT FROM d.segment AS opens,
            d.customer_id, d.site_no, d.customer_name,
            if(opens OR a.customer_name IS DISTINCT FROM d.customer_name, d.email, a.email),
            d.city, d.segment, if(opens, d.credit_limit, a.credit_limit), d.tenant_id,
            if(opens, d.ingestion_date, a.ingestion_date), d.step
        FROM active a
        JOIN daily d ON d.tenant_id = a.tenant_id AND d.customer_id = a.customer_id
            AND d.site_no = a.site_no AND d.step = a.step + 1
    )
),
versions AS (
    SELECT * FROM active
    QUALIFY step = max(step) OVER (PARTITION BY tenant_id, customer_id, site_no, ingestion_date)
)
SELECT customer_id AS customer_key, site_no, customer_name AS display_name, email, city, segment,
    credit_limit, tenant_id, ingestion_date, ingestion_date AS valid_from,
    lead(ingestion_date, 1, DATE '9999-12-31') OVER history AS valid_to,
    lead(ingestion_date) OVER history IS NULL AS is_active
FROM versions
WINDOW history AS (PARTITION BY tenant_id, customer_id, site_no ORDER BY ingestion_date)
