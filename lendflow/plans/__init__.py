"""The lending data model as DataFrame plans: raw, core, marts, quality and reports."""
