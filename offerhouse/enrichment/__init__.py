"""Tables that extend the star schema: parsed salaries, requirements, employers and reposts."""
