"""End-to-end plans: the full warehouse build, the nightly job and the
named queries over a folder of raw extracts."""
