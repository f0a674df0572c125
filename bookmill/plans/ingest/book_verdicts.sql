-- uses: judged_launches
SELECT launch_id, arrival_id, status, reason FROM judged_launches WHERE NOT v1_enabled
