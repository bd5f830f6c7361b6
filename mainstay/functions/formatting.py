"""Number formatting for CSV exports."""


def export_number(value: str, digits: int = 12) -> str:
    """Format a double with at most `digits` significant digits. Fast enough to apply to entire tables."""
    scale = f"pow(10D, {digits - 1} - floor(log10(abs({value}))))"
    # Powers of ten are exact up to 1e22. Fall back to the slower format_string where the scale could be inexact.
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} = 0 THEN '0' "
        f"WHEN abs({value}) >= 1e{digits - 22}D AND abs({value}) < 1e{digits}D "
        f"THEN CAST(rint({value} * {scale}) / {scale} AS STRING) "
        f"ELSE format_string('%.{digits - 1}e', {value}) END"
    )
