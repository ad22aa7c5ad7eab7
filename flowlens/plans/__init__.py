"""Query plans of the study, as DataFrame functions: cleaning, flows, reports,
chart tables, register analyses and audits."""
