SELECT * FROM perf
