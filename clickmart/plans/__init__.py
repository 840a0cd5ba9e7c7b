"""End-to-end plans: from raw tables to marts, reports and batch jobs."""
