SELECT
    input_file,
    client_dir,
    landed_at,
    (
        SELECT min(requested_at)
        FROM arrivals
        WHERE input_file = book.input_file AND requested_at > landed_at + INTERVAL 15 MINUTES
    ) AS late_launch_at
FROM book_files AS book
WHERE NOT EXISTS (
    FROM arrivals
    WHERE input_file = book.input_file AND requested_at BETWEEN landed_at AND landed_at + INTERVAL 15 MINUTES
)
