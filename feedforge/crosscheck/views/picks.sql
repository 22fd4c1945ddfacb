SELECT run_time, feed, arg_max(file_id, age) AS file_id
FROM accepted_files JOIN run_times ON modified_time < run_time
GROUP BY run_time, feed, folder_id
