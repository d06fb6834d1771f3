"""End-to-end jobs that read raw or stored tables and write their results to a warehouse."""
