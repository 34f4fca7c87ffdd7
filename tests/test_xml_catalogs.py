"""XML catalogues keep every space, line break and empty list."""

import os

from vulnlake.plans.weakness import load_xml_catalogs
from vulnlake.sources.store import Warehouse

WEAKNESSES = """<?xml version="1.0"?><Catalog>
<Weakness ID="1" Name=" A &amp;&#10;B "><Description>  two
lines &lt;p&gt; </Description></Weakness>
<Weakness ID="2" Name=""><Description></Description></Weakness>
<Weakness ID="3"><Description>no name</Description></Weakness><Weakness ID="4" Name="no text"/></Catalog>"""
PATTERNS = """<Catalog><Attack_Pattern ID="9" Name="n"><Description><p> one</p><p></p><p>two </p></Description>
<Prerequisites><Prerequisite> x </Prerequisite><Prerequisite></Prerequisite><Prerequisite>
</Prerequisite></Prerequisites><Mitigations><Mitigation>  </Mitigation><Mitigation/><Mitigation><p>a</p><p>b</p></Mitigation><Mitigation> c</Mitigation></Mitigations>
<Related_Weaknesses><Related_Weakness CWE_ID="2"/><Related_Weakness CWE_ID="3"/><Related_Weakness CWE_ID="1"/><Related_Weakness CWE_ID="2"/></Related_Weaknesses>
</Attack_Pattern><Attack_Pattern ID="8" Name="m"><Description> </Description><Mitigations></Mitigations><Prerequisites/></Attack_Pattern>
<Attack_Pattern ID="7" Name="no text"/></Catalog>"""


def test_documents(spark, scratch):
    paths = []
    for name, text in (("cwe.xml", WEAKNESSES), ("capec.xml", PATTERNS)):
        paths.append(os.path.join(scratch, name))
        with open(paths[-1], "w") as file:
            file.write(text)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    found = {r.id: tuple(r)[2:] for r in load_xml_catalogs(spark, *paths, warehouse=wh.root).collect()}
    assert {i: r for i, r in found.items() if i.startswith("C")} == {
        "CWE-1": (" A &\nB ", "  two\nlines <p> ", None, None, None), "CWE-2": ("", "", None, None, None),
        "CAPEC-9": ("n", " one two ", [" x ", "", "\n"], ["  ", "a b", " c"], ["CWE-2", "CWE-1", "CWE-2"]),
        "CAPEC-8": ("m", " ", [], [], [])}
    assert len(found) == 6
    assert [wh.read(t).count() for t in ("cwe", "capec", "cwe_capec")] == [4, 2, 3]
