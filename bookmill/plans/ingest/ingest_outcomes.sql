-- uses: decided_launches
SELECT *
FROM (
    SELECT job_name, verdict, NULL::BIGINT AS launch_id, NULL::VARCHAR AS reason FROM outcomes
    UNION ALL
    SELECT coalesce(job_name, 'local-' || launch_id), 'BUSINESS_' || status, launch_id, reason
    FROM decided_launches
    WHERE status IN ('ACCEPTED', 'FILE_FATAL')
)
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY launch_id NULLS FIRST) = 1
