SELECT file_path, posting_lines, declared_lines, verdict
FROM branch_verdicts
