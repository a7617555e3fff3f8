"""Air quality by district: published pollutant levels, comparisons and audits."""
