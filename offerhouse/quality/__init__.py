"""Data quality: declarative checks on the models, and audits that diagnose their failures."""
