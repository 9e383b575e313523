"""Star schema table definitions and the DataFrame plans that populate them.

There are three variants, which intentionally produce different results from the same input:

                        warehouse            lake               gated
    blank text          null                 kept               kept
    overlong text       truncated            kept               row rejected
    durations           whole seconds        unrounded          whole seconds
    fact table events   any page, matched    plays, matched     plays, all
    catalog join key    names and length     names              names and length
    duplicate facts     removed              kept               kept
    fact key            gapless number       unique number      hash of session and time
    fact location       the artist's         the listener's     the listener's
    time table grain    distinct event time  play               fact row
    Sunday is           0                    1                  "0"
"""
